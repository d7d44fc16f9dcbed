-- Each country's months against the same calendar month of all years.
WITH months AS (
    SELECT country, month_start, coalesce(sum(dm_kg), 0) AS dm_kg
    FROM (SELECT DISTINCT country FROM country_monthly_dry_matter)
    CROSS JOIN (SELECT make_date(yr, unnest(range(1, 13)), 1) AS month_start FROM fire_years)
    LEFT JOIN country_monthly_dry_matter USING (country, month_start)
    GROUP BY ALL
)
SELECT *, avg(dm_kg) OVER same_month AS usual_kg, stddev_pop(dm_kg) OVER same_month AS spread_kg,
       (dm_kg - usual_kg) / nullif(spread_kg, 0) AS z_score
FROM months
WINDOW same_month AS (PARTITION BY country, month(month_start))
