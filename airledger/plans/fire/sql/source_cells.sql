-- The coordinates and stored area of each cell of the fire grid.
SELECT iy, ix,
       max(value) FILTER (dataset = 'lat') AS lat,
       max(value) FILTER (dataset = 'lon') AS lon,
       max(value) FILTER (dataset = 'ancill/grid_cell_area') AS area_m2
FROM raster_cells
WHERE month_start IS NULL
GROUP BY iy, ix
