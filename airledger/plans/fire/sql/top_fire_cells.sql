-- The hundred cells that burned most in each year.
WITH yearly AS (
    SELECT yr, iy, ix, lat, lon, sum(dm * area_m2) AS dm_kg,
           month(first(month_start ORDER BY dm DESC, month_start))::INT AS peak_month
    FROM burning_cells
    GROUP BY ALL
)
SELECT yr, (row_number() OVER (PARTITION BY yr ORDER BY dm_kg DESC, iy, ix))::INT AS rank_no,
       iy, ix, lat, lon, dm_kg, peak_month, dm_kg / sum(dm_kg) OVER (PARTITION BY yr) AS year_share
FROM yearly
QUALIFY rank_no <= 100
