-- Yearly kt of every mask country, fire type and species, in both VOC units.
WITH yearly AS (
    SELECT country, fire_type, year(month_start)::INT AS yr, sum(dm_kg) AS dm_kg FROM country_contributions GROUP BY ALL
)
SELECT voc_unit, country, fire_type, em,
       CASE em WHEN 'BC' THEN 'C' WHEN 'NMVOC' THEN voc_unit[4:] ELSE em END AS substance,
       yr, coalesce(dm_kg, 0) * factor / 1e6 AS amount
FROM (SELECT DISTINCT iso AS country FROM country_mask) CROSS JOIN prepare_factors CROSS JOIN fire_years
LEFT JOIN yearly USING (country, fire_type, yr)
