-- Mt by gas, merged country and reporting sector in every year of the release, with World totals.
WITH sums AS (
    SELECT em AS gas, coalesce(merged, country) AS country, report_sector AS sector, yr, sum(amount) / 1000 AS amount
    FROM read_inventory_release JOIN sector_pairs USING (sector) LEFT JOIN merged_codes USING (country)
    WHERE em IS NOT NULL AND country <> 'World' AND units LIKE 'kt%'
    GROUP BY 1, 2, 3, 4
), years AS (
    SELECT DISTINCT unnest(regexp_extract_all(header_line, '\d{4}'))::INT AS yr FROM current_release_files
), completed AS (
    SELECT gas, country, sector, yr, coalesce(amount, 0) AS amount
    FROM (SELECT DISTINCT gas, country, sector FROM sums) CROSS JOIN years
    LEFT JOIN sums USING (gas, country, sector, yr)
)
SELECT gas, coalesce(country, 'World') AS country, sector,
       if(gas IN ('BC', 'CH4', 'CO', 'CO2', 'NH3', 'NMVOC', 'NOx', 'OC', 'SO2'), 'Mt ' || gas || '/yr', NULL) AS unit,
       yr, sum(amount) AS amount
FROM completed
GROUP BY gas, sector, yr, ROLLUP (completed.country)
