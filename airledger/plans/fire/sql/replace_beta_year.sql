-- Yearly burned mass per cell, from the incoming file of a year where there is one.
SELECT yr, iy, ix, sum(dm * area_m2) AS dm_kg, file_path
FROM unsplit_dry_matter
WHERE folder = if(yr IN (SELECT yr FROM raster_cells WHERE folder = 'incoming'), 'incoming', 'data_raw')
GROUP BY ALL
HAVING dm_kg > 0
