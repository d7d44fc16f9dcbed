-- Sums by reporting sector, with the unmapped ones kept apart.
SELECT em, country, coalesce(report_sector, 'Unmapped') AS report_sector, yr,
       sum(amount) AS amount_kt, count(DISTINCT sector) AS n_sectors
FROM reportable_values LEFT JOIN sector_pairs USING (sector)
GROUP BY ALL
