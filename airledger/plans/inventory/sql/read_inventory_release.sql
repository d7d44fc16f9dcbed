-- The well-formed lines of the current release, one row per year.
SELECT file_path, em, country, sector, units,
       unnest(year_fields)[2:]::INT AS yr,
       nullif(try_cast(unnest(value_fields) AS DOUBLE), 'NaN'::DOUBLE) AS amount
FROM screened_lines JOIN current_release_files USING (file_path)
WHERE coalesce(reason, '') NOT IN ('blank', 'field_count', 'bad_number')
