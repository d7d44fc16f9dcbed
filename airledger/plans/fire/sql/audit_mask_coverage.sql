-- The claims on each grid cell and on each other place in the mask.
WITH places AS (
    SELECT lat, lon, bool_or(ty IS NOT NULL) AS on_grid,
           count(claim) AS n_countries, coalesce(sum(claim), 0) AS weight_sum,
           first(iso ORDER BY claim DESC, iso) FILTER (claim > 0) AS main_iso
    FROM (SELECT *, if(weight > 0 AND NOT isnan(weight), weight, NULL) AS claim FROM country_mask)
    FULL JOIN target_cells USING (lat, lon)
    GROUP BY ALL
)
SELECT lat, lon,
       CASE
           WHEN NOT on_grid THEN 'off_grid'
           WHEN n_countries = 0 THEN 'empty'
           WHEN weight_sum > 1.001 THEN 'over'
           WHEN weight_sum < 0.999 THEN 'partial'
           ELSE 'full'
       END AS status,
       n_countries, weight_sum, main_iso
FROM places
