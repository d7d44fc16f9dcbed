-- Counts and ranges of every raster.
SELECT file_path, dataset, count(*) AS n_values, count(*) - count(value) AS n_missing,
       count(*) FILTER (value = 0) AS n_zero,
       min(value) AS min_value, max(value) AS max_value, sum(abs(value)) AS abs_total
FROM raster_cells
GROUP BY ALL
