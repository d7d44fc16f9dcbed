-- Every series without empty labels in every year, null where it has no amount.
WITH sums AS (
    SELECT em, country, sector, units, yr, sum(amount) AS amount
    FROM labelled_values
    WHERE '' NOT IN (em, country, sector, units)
    GROUP BY ALL
)
SELECT em, country, sector, units, yr, amount
FROM (SELECT DISTINCT em, country, sector, units FROM sums) CROSS JOIN (SELECT DISTINCT yr FROM sums)
LEFT JOIN sums USING (em, country, sector, units, yr)
