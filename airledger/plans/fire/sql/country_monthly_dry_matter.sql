-- Dry matter by country, month and fire type.
SELECT country, month_start, fire_type, sum(c.dm_kg) AS dm_kg, count(*) FILTER (c.dm_kg > 0) AS n_cells
FROM country_contributions c
GROUP BY ALL
HAVING sum(c.dm_kg) > 0
