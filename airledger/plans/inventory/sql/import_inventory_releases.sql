-- The well-formed lines of all usable files, one row per year, with the newest complete release marked.
WITH usable AS (
    SELECT release_name,
           'inventory/data_raw/' || em || '_INV_emissions_by_country_sector_v' || release_name || '.csv' AS file_path
    FROM check_release_files
    WHERE status IN ('ok', 'year_gap')
), complete AS (
    SELECT release_name FROM usable GROUP BY release_name HAVING count(*) = 10
)
SELECT release_name, release_name IS NOT DISTINCT FROM (SELECT max(release_name) FROM complete) AS is_current,
       line_id AS series_id, unnest(year_fields)[2:]::INT AS yr, em, country, sector, units,
       nullif(try_cast(unnest(value_fields) AS DOUBLE), 'NaN'::DOUBLE) AS amount, modified_at AS reported_at
FROM screened_lines JOIN usable USING (file_path) JOIN source_files USING (file_path)
WHERE coalesce(reason, '') NOT IN ('blank', 'field_count', 'bad_number')
