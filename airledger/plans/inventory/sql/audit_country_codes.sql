-- Which sources know each country code.
WITH codes AS (
    SELECT code AS country,
           (SELECT count(*) FROM inventory_values v WHERE v.country = code) AS n_inventory_rows,
           (SELECT count(*) FROM country_mask WHERE iso = code) AS n_mask_rows,
           (SELECT count(DISTINCT scheme) FROM region_links WHERE area_code = code AND parent_code IS NOT NULL)
               AS n_schemes,
           (
               SELECT min(iso) FROM country_mask
               WHERE translate(trim(iso, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                   = translate(trim(code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ) AS lookalike
    FROM (SELECT country AS code FROM inventory_values UNION SELECT iso FROM country_mask)
    WHERE code IS NOT NULL
)
SELECT country,
       CASE WHEN n_mask_rows = 0 THEN 'inventory_only' WHEN n_inventory_rows = 0 THEN 'mask_only' ELSE 'both' END
           AS status,
       n_inventory_rows, n_mask_rows, n_schemes,
       if(n_mask_rows = 0, lookalike, NULL) AS likely_code
FROM codes
