-- The national rows, followed by their World totals.
WITH countries AS (
    SELECT em, country, sector, units, yr, if(isnan(amount), NULL, amount) AS amount
    FROM inventory_values
    WHERE country IS DISTINCT FROM 'World'
)
SELECT * FROM countries
UNION ALL
SELECT em, 'World', sector, units, yr, coalesce(sum(amount), 0)
FROM countries
WHERE em IS NOT NULL AND sector IS NOT NULL AND units IS NOT NULL
GROUP BY em, sector, units, yr
