-- The ten species' factors in both VOC units.
WITH units AS (
    SELECT unnest(['kg VOC', 'kg C']) AS voc_unit
)
SELECT voc_unit, em, fire_type, factor
FROM units CROSS JOIN factor_table JOIN reported_species ON em = species
WHERE em <> 'NMVOC'
UNION ALL
SELECT voc_unit, 'NMVOC', fire_type,
       coalesce(sum(factor * if(voc_unit = 'kg C', carbon_share, 1)) FILTER (m.species IS NOT NULL), 0)
FROM units CROSS JOIN factor_table f LEFT JOIN voc_members m ON m.species = f.species
GROUP BY voc_unit, fire_type
