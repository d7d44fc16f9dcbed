-- Each emissions variable of the raw files, once for each of its shares if it has any.
WITH raw AS (
    SELECT *, string_split(dataset, '/') AS path
    FROM raster_cells
    WHERE folder = 'data_raw' AND dataset LIKE 'emissions/%'
)
SELECT *
FROM (SELECT month_start, path[3] AS var_name, iy, ix, value FROM raw WHERE len(path) = 3)
LEFT JOIN (
    SELECT month_start, split_part(path[4], '_', 1) AS var_name, split_part(path[4], '_', 2) AS fire_type, iy, ix,
           value AS share
    FROM raw
    WHERE path[3] = 'partitioning'
) USING (month_start, var_name, iy, ix)
