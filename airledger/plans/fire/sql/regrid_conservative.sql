-- Yearly mass per target cell, by the area that it shares with each source cell.
WITH halves AS (
    SELECT (max(lat) - min(lat)) / (count(DISTINCT lat) - 1) / 2 AS dy,
           (max(lon) - min(lon)) / (count(DISTINCT lon) - 1) / 2 AS dx
    FROM source_cells
), bands AS (
    SELECT iy, t.lat, sin(radians(least(north, s.lat + dy))) - sin(radians(greatest(south, s.lat - dy))) AS height
    FROM (SELECT DISTINCT iy, lat FROM source_cells) s, (SELECT DISTINCT lat, south, north FROM target_cells) t, halves
), slices AS (
    SELECT ix, t.lon, radians(least(east, s.lon + dx) - greatest(west, s.lon - dx)) AS width
    FROM (SELECT DISTINCT ix, lon FROM source_cells) s, (SELECT DISTINCT lon, west, east FROM target_cells) t, halves
), yearly AS (
    SELECT yr, iy, ix, sum(dm) AS dm FROM unsplit_dry_matter WHERE folder = 'data_raw' GROUP BY ALL
)
SELECT yr, lat, lon, sum(dm * 6371e3 * 6371e3 * height * width) AS dm_kg, count(*) FILTER (dm > 0) AS n_sources
FROM yearly JOIN bands USING (iy) JOIN slices USING (ix)
WHERE height > 0 AND width > 0
GROUP BY ALL
HAVING dm_kg > 0
