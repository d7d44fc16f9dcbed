-- The stored and the current release's sums, side by side.
SELECT em, country, sector, yr, old_kt, new_kt
FROM (SELECT em, country, sector, yr, sum(amount) AS old_kt FROM reportable_values GROUP BY ALL)
FULL JOIN (
    SELECT em, country, sector, yr, sum(amount) AS new_kt
    FROM read_inventory_release
    WHERE em IS NOT NULL AND sector IS NOT NULL AND country <> 'World' AND units LIKE 'kt%' AND amount IS NOT NULL
    GROUP BY ALL
) USING (em, country, sector, yr)
