-- Stored against implied carbon, over the burning cells without missing values.
WITH implied AS (
    SELECT month_start, iy, ix, 1000 * sum(value * share * factor) AS implied
    FROM cells_with_shares JOIN factor_table USING (fire_type)
    WHERE var_name = 'DM' AND value > 0 AND species = 'C'
    GROUP BY ALL
    HAVING count(share) = 6
)
SELECT month_start, count(*) AS n_cells, count(*) FILTER (abs(value - implied) > 0.1 * value) AS n_off,
       sum(value * area_m2) / 1000 AS stored_kg, sum(implied * area_m2) / 1000 AS implied_kg
FROM implied JOIN raster_cells USING (month_start, iy, ix) JOIN source_cells USING (iy, ix)
WHERE folder = 'data_raw' AND dataset LIKE 'emissions/__/C' AND value IS NOT NULL
GROUP BY month_start
