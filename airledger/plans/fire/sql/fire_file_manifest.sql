-- The listed raster files and what they hold.
WITH listed AS (
    SELECT file_path, split_part(parse_filename(file_path, true), '_', 2) AS token,
           if(regexp_full_match(token, '\d{4}'), try_cast(token AS INT), NULL) AS yr
    FROM source_files
    WHERE file_path LIKE 'fire/%.hdf5'
)
SELECT file_path, yr, ends_with(file_path, '_beta.hdf5') AS is_beta,
       count(dataset) AS n_strips,
       count(DISTINCT dataset) AS n_datasets,
       count(DISTINCT dataset) FILTER (dataset LIKE 'emissions/__/DM') AS n_months,
       count(yr) OVER (PARTITION BY yr) > 1 AS repeated_year,
       file_path IS NOT DISTINCT FROM min(file_path) FILTER (starts_with(file_path, 'fire/data_raw/')) OVER ()
           AS gives_static
FROM listed LEFT JOIN fire_rasters USING (file_path)
GROUP BY file_path, yr
