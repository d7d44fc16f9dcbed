-- The cells of the template's grid, with their indices, edges and spherical area.
WITH lats AS (
    SELECT lat, (row_number() OVER (ORDER BY lat) - 1)::INT AS ty, lat - lag(lat) OVER (ORDER BY lat) AS gap
    FROM (SELECT DISTINCT lat FROM grid_template)
), lons AS (
    SELECT lon, (row_number() OVER (ORDER BY lon) - 1)::INT AS tx, lon - lag(lon) OVER (ORDER BY lon) AS gap
    FROM (SELECT DISTINCT lon FROM grid_template)
), steps AS (
    SELECT (SELECT min(gap) FROM lats) AS height, (SELECT min(gap) FROM lons) AS width
)
SELECT lat, lon, ty, tx,
       greatest(lat - height / 2, -90) AS south, least(lat + height / 2, 90) AS north,
       lon - width / 2 AS west, lon + width / 2 AS east,
       6371e3 * 6371e3 * radians(width) * (sin(radians(north)) - sin(radians(south))) AS area_m2
FROM lats, lons, steps
