-- The faults of the sector mapping against the stored values.
WITH counts AS (
    SELECT sector, count(*) AS n_rows, count(*) FILTER ((em || country || sector || units) IS NULL) AS n_incomplete
    FROM inventory_values
    GROUP BY sector
)
SELECT sector, NULL::VARCHAR AS report_sector, 'unmapped' AS reason, n_rows
FROM counts ANTI JOIN sector_pairs USING (sector)
WHERE sector IS NOT NULL
UNION ALL
SELECT sector, report_sector, 'unused', 0
FROM sector_pairs ANTI JOIN counts USING (sector)
UNION ALL
SELECT sector, report_sector, 'many_targets', coalesce(n_rows, 0)
FROM sector_pairs LEFT JOIN counts USING (sector)
WHERE sector IN (SELECT sector FROM sector_pairs GROUP BY sector HAVING count(*) > 1)
UNION ALL
SELECT sector, report_sector, 'null_label', n_incomplete
FROM counts LEFT JOIN sector_pairs USING (sector)
WHERE n_incomplete > 0
