-- Each series' starting value and its range over the last ten years.
SELECT origin, country, em, sector, max(yr) AS base_yr,
       if(origin = 'fire', avg(amount), arg_max(amount, yr)) AS base_mt, min(amount) AS low_mt, max(amount) AS high_mt
FROM build_national_history
WHERE yr >= (SELECT max(yr) - 9 FROM build_national_history)
GROUP BY origin, country, em, sector
