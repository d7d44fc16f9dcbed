-- Dry matter, carbon and burned area side by side, where any is missing or not zero.
WITH raw AS (
    SELECT *, regexp_extract(dataset, '^(?:emissions|burned_area)/\d\d/(DM|C|burned_fraction)$', 1) AS name
    FROM raster_cells
    WHERE folder = 'data_raw'
), cells AS (
    SELECT yr, month_start, iy, ix, map(list(name), list(value)) AS stored
    FROM raw
    WHERE name <> '' AND value IS DISTINCT FROM 0
    GROUP BY ALL
)
SELECT month_start, iy, ix, lat, lon, area_m2,
       if(map_contains(stored, 'DM'), stored['DM'], 0) AS dm,
       if(map_contains(stored, 'C'), stored['C'], 0) AS carbon,
       CASE
           WHEN map_contains(stored, 'burned_fraction') THEN stored['burned_fraction']
           WHEN yr IN (SELECT yr FROM raw WHERE starts_with(dataset, 'burned_area/')) THEN 0
       END AS burned_fraction
FROM cells JOIN source_cells USING (iy, ix)
