-- Sums over all the countries that reach a region within a scheme.
WITH RECURSIVE reached(scheme, country, region) AS (
    SELECT scheme, area_code, parent_code FROM region_links WHERE parent_code IS NOT NULL
    UNION
    SELECT r.scheme, r.country, l.parent_code
    FROM reached r JOIN region_links l ON l.scheme = r.scheme AND l.area_code = r.region
    WHERE l.parent_code IS NOT NULL
)
SELECT scheme, region, em, yr, sum(amount_kt) AS amount_kt, count(DISTINCT country) AS n_countries
FROM national_totals JOIN reached USING (country)
GROUP BY ALL
