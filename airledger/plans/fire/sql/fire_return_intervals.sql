-- Each cell's runs of burning months. Within a run, month number minus row number is constant.
WITH months AS (
    SELECT iy, ix, month_start, year(month_start) * 12 + month(month_start) AS n,
           n - row_number() OVER (PARTITION BY iy, ix ORDER BY month_start) AS run
    FROM burning_cells
), episodes AS (
    SELECT iy, ix, count(*) AS n_months, min(month_start) AS starts, max(month_start) AS ends,
           min(n) - lag(min(n)) OVER in_time AS since_start, min(n) - lag(max(n)) OVER in_time - 1 AS pause
    FROM months
    GROUP BY iy, ix, run
    WINDOW in_time AS (PARTITION BY iy, ix ORDER BY run)
)
SELECT iy, ix, count(*)::INT AS n_episodes, max(n_months)::INT AS longest_months,
       min(starts) AS first_month, max(ends) AS last_month,
       avg(since_start) AS mean_return_months, max(pause)::INT AS longest_pause_months
FROM episodes
GROUP BY iy, ix
