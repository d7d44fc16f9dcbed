-- The positive claims on the grid, with their areas and shares of their country.
SELECT iso, ty, tx, weight, weight * c.area_m2 AS area_m2,
       weight * c.area_m2 / sum(weight * c.area_m2) OVER (PARTITION BY iso) AS country_share
FROM country_mask JOIN target_cells c USING (lat, lon)
WHERE weight > 0 AND NOT isnan(weight)
