-- The median slope between all pairs of years, and how many pairs rise and fall.
WITH yearly AS (
    SELECT country, fire_type, yr, coalesce(sum(dm_kg), 0) AS kg
    FROM (SELECT DISTINCT country, fire_type FROM country_monthly_dry_matter) CROSS JOIN fire_years
    LEFT JOIN (SELECT *, year(month_start) AS yr FROM country_monthly_dry_matter) USING (country, fire_type, yr)
    GROUP BY ALL
)
SELECT a.country, a.fire_type,
       (count(DISTINCT a.yr) FILTER (a.kg > 0))::INT AS n_fire_years,
       median((b.kg - a.kg) / (b.yr - a.yr)) AS slope_kg,
       (count(*) FILTER (b.kg - a.kg > 1e-6 * b.kg))::INT AS n_rising,
       (count(*) FILTER (a.kg - b.kg > 1e-6 * a.kg))::INT AS n_falling
FROM yearly a LEFT JOIN yearly b ON b.country = a.country AND b.fire_type = a.fire_type AND b.yr > a.yr
GROUP BY a.country, a.fire_type
