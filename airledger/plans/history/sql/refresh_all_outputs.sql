-- The size, years and absolute sum of the four outputs.
SELECT output_name, count(*) // count(DISTINCT yr) AS n_series, count(DISTINCT nullif(country, 'World')) AS n_countries,
       min(yr) AS first_yr, max(yr) AS last_yr, sum(abs(amount)) AS abs_total
FROM (
    SELECT 'inventory' AS output_name, country, yr, amount FROM prepare_inventory
    UNION ALL
    SELECT 'fire_countries', country, yr, amount FROM grid_to_country
    UNION ALL
    SELECT 'fire_report', country, yr, amount FROM prepare_fire_report
    UNION ALL
    SELECT 'national_history', country, yr, amount FROM build_national_history
)
GROUP BY output_name
