-- The years that have a raw file.
SELECT DISTINCT yr FROM raster_cells WHERE folder = 'data_raw'
