-- The national history of three species per source, with other country groups and burning sectors.
WITH chosen_files AS (
    SELECT * FROM current_release_files WHERE regexp_matches(file_path, '/(CH4|CO2|NOx)_INV')
), years AS (
    SELECT unnest(regexp_extract_all(header_line, '\d{4}'))::INT AS yr FROM chosen_files
    INTERSECT
    SELECT yr FROM fire_years
), burned AS (
    SELECT country, fire_type, year(month_start)::INT AS yr, sum(dm_kg) AS dm_kg FROM country_contributions GROUP BY ALL
), stacked AS (
    SELECT 'inventory' AS origin, country, em, report_sector AS sector, yr, amount / 1000 AS amount
    FROM read_inventory_release JOIN chosen_files USING (file_path) JOIN sector_pairs USING (sector)
    WHERE em IS NOT NULL AND country <> 'World' AND units LIKE 'kt%'
    UNION ALL
    SELECT 'fire', country, species,
           CASE
               WHEN fire_type IN ('BORF', 'TEMF') THEN 'Forest Burning'
               WHEN fire_type IN ('DEFO', 'PEAT') THEN 'Land Clearing'
               WHEN fire_type = 'SAVA' THEN 'Grassland Burning'
               ELSE fire_type
           END,
           yr, dm_kg * factor * if(species = 'NOx', 46 / 30, 1) / 1e9
    FROM (SELECT DISTINCT iso AS country FROM country_mask) CROSS JOIN factor_table
    LEFT JOIN burned USING (country, fire_type)
    WHERE species IN ('C', 'CH4', 'NOx')
), sums AS (
    SELECT origin, em, sector, yr, sum(amount) AS amount,
           CASE
               WHEN country IN ('xla', 'sdn', 'ssd') THEN 'group_a'
               WHEN country IN ('srb', 'srb (kosovo)') THEN 'group_b'
               ELSE country
           END AS code
    FROM stacked
    GROUP BY ALL
)
SELECT origin, coalesce(code, 'World') AS country, em, sector, 'Mt ' || em || '/yr' AS unit, years.yr,
       coalesce(sum(amount) FILTER (sums.yr = years.yr), 0) AS amount
FROM sums CROSS JOIN years
GROUP BY origin, em, sector, years.yr, ROLLUP (code)
