-- The area of each cell of the template's grid.
SELECT lat, lon, area_m2 FROM target_cells
