-- Yearly Mt by country and variable with World totals, in both VOC units.
SELECT voc_unit, em, sector, 'History' AS model, 'BURN2.1s' AS scenario, coalesce(e.country, 'World') AS country,
       concat_ws(
           '|', 'CMIP7 History|Emissions', CASE em WHEN 'SO2' THEN 'Sulfur' WHEN 'NMVOC' THEN 'VOC' ELSE em END, sector
       ) AS variable,
       'Mt ' || substance AS unit, yr, sum(amount) / 1000 AS amount
FROM country_emissions e JOIN burning_sectors USING (fire_type)
GROUP BY voc_unit, em, sector, substance, yr, ROLLUP (e.country)
