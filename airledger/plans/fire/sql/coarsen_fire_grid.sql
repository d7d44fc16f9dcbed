-- Yearly burned mass in blocks of five sizes.
WITH blocks AS (
    SELECT block_size, iy, ix, iy // block_size AS block_y, ix // block_size AS block_x,
           sum(area_m2) OVER (PARTITION BY block_size, block_y, block_x) AS block_m2
    FROM source_cells, (SELECT unnest([2, 4, 8, 16, 32]) AS block_size)
)
SELECT block_size, yr, block_y, block_x, sum(dm * area_m2) AS dm_kg, dm_kg / max(block_m2) AS dm_per_m2
FROM unsplit_dry_matter JOIN blocks USING (iy, ix)
WHERE folder = 'data_raw'
GROUP BY block_size, yr, block_y, block_x
HAVING dm_kg > 0
