-- Monthly dry matter of all folders, with each cell's place and area.
SELECT folder, file_path, yr, month_start, iy, ix, value AS dm, lat, lon, area_m2
FROM raster_cells JOIN source_cells USING (iy, ix)
WHERE dataset LIKE 'emissions/__/DM'
