-- The national rows of both jobs in common terms, in all their years.
SELECT 'inventory' AS origin, country, gas AS em, sector, yr, amount FROM prepare_inventory WHERE country <> 'World'
UNION ALL
SELECT 'fire', coalesce(merged, country), em, sector, yr, amount * if(em = 'NOx', 46 / 30, 1)
FROM fire_reports LEFT JOIN merged_codes USING (country)
WHERE voc_unit = 'kg VOC' AND country <> 'World'
