-- The state of each species' file in each release.
WITH releases AS (
    SELECT DISTINCT regexp_extract(
        file_path, '^inventory/data_raw/[^/]+_INV_emissions_by_country_sector_v([^/]+)\.csv$', 1
    ) AS release_name
    FROM source_files
), headers AS (
    SELECT release_name, em, file_path,
           [regexp_replace(f, '^"(.*)"$', '\1') FOR f IN string_split(header_line, ',')] AS fields,
           [if(regexp_full_match(f, '.\d{4}'), try_cast(f[2:] AS INT), NULL) FOR f IN fields[5:]] AS years,
           list_sort(fields[:4]) = ['country', 'em', 'sector', 'units']
               AND len(years) > 0 AND list_unique(years) = len(years) AS is_sound
    FROM releases
    JOIN reported_species ON release_name <> ''
    LEFT JOIN source_files
        ON file_path = 'inventory/data_raw/' || em || '_INV_emissions_by_country_sector_v' || release_name || '.csv'
)
SELECT release_name, em,
       CASE
           WHEN file_path IS NULL THEN 'absent'
           WHEN is_sound IS NOT TRUE THEN 'bad_header'
           WHEN list_max(years) - list_min(years) >= len(years) THEN 'year_gap'
           ELSE 'ok'
       END AS status,
       if(is_sound, list_min(years), NULL) AS first_yr,
       if(is_sound, list_max(years), NULL) AS last_yr,
       (SELECT count(*) FROM inventory_lines l WHERE l.file_path = headers.file_path) AS n_lines
FROM headers
