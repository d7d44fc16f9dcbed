-- Mt under three levels of variable names, by country and for the World.
WITH named AS (
    SELECT CASE em WHEN 'SO2' THEN 'Sulfur' WHEN 'NMVOC' THEN 'VOC' ELSE em END AS species, *
    FROM reportable_values JOIN sector_pairs USING (sector)
)
SELECT coalesce(country, 'World') AS country,
       concat_ws('|', 'CMIP7 History|Emissions', species, report_sector, sector) AS variable,
       yr, sum(amount) / 1000 AS amount_mt
FROM named
GROUP BY species, yr, ROLLUP (named.country), ROLLUP (report_sector, sector)
