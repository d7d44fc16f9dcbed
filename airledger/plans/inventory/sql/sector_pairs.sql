-- The usable pairs of the mapping sheet.
SELECT DISTINCT sector, report_sector
FROM sector_map
WHERE sector IS NOT NULL AND report_sector IS NOT NULL
