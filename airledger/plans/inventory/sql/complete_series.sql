-- Every series in every year, 0 where it has no amount.
SELECT em, country, sector, units, yr, coalesce(sum(amount), 0) AS amount, count(amount) = 0 AS is_filled
FROM (SELECT DISTINCT em, country, sector, units FROM labelled_values)
CROSS JOIN (SELECT DISTINCT yr FROM labelled_values)
LEFT JOIN labelled_values USING (em, country, sector, units, yr)
GROUP BY ALL
