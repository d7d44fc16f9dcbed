-- Every stored element of every raster, with NaN as null.
SELECT file_path, split_part(file_path, '/', 2) AS folder,
       split_part(parse_filename(file_path, true), '_', 2)::INT AS yr,
       dataset, make_date(yr, try_cast(split_part(dataset, '/', 2) AS INT), 1) AS month_start,
       iy, ix::INT AS ix, if(isnan(element), NULL, element) AS value
FROM (
    SELECT file_path, dataset, iy, ix0 + generate_subscripts(vals, 1) - 1 AS ix, unnest(vals) AS element
    FROM fire_rasters
)
