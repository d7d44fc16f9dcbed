-- Mt by reporting sector, with copies counted once.
SELECT em, country, report_sector, yr, sum(amount) / 1000 AS amount_mt, count(*) AS n_series
FROM (SELECT DISTINCT * FROM reportable_values) JOIN sector_pairs USING (sector)
GROUP BY ALL
