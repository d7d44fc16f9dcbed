-- The history summed to each country's first direct parent in every scheme.
SELECT scheme, coalesce(parent, 'Unassigned') AS region, em, sector, yr,
       sum(amount) AS amount, count(DISTINCT country) AS n_countries
FROM build_national_history CROSS JOIN (SELECT DISTINCT scheme FROM region_links)
LEFT JOIN (SELECT scheme, area_code AS country, min(parent_code) AS parent FROM region_links GROUP BY ALL)
    USING (scheme, country)
WHERE country <> 'World'
GROUP BY ALL
