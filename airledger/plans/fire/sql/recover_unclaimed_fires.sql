-- The dry matter in the unclaimed parts of cells, by the nearest country.
WITH gaps AS (
    SELECT lat, lon, c.area_m2, 1 - coalesce(sum(weight), 0) AS gap
    FROM target_cells c LEFT JOIN load_country_mask USING (ty, tx)
    GROUP BY ALL
)
SELECT iso AS country, year(month_start)::INT AS yr,
       sum(if(n_steps = 0, amount * area_m2 * gap, 0)) AS partial_kg,
       sum(if(n_steps > 0, amount * area_m2 * gap, 0)) AS unmasked_kg,
       max(n_steps) AS farthest_steps
FROM regrid_bilinear JOIN gaps USING (lat, lon) JOIN assign_unmasked_cells USING (lat, lon)
WHERE amount > 0 AND gap > 1e-9 AND iso IS NOT NULL
GROUP BY ALL
