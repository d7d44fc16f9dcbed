-- Dry matter by fire type at the template's points. A source point's weight falls to 0 one step away from it.
WITH lats AS (
    SELECT DISTINCT iy, lat FROM source_cells
), lons AS (
    SELECT DISTINCT ix, lon FROM source_cells
), row_weights AS (
    SELECT iy, t.lat, 1 - abs(t.lat - s.lat) / (SELECT (max(lat) - min(lat)) / (count(*) - 1) FROM lats) AS wy
    FROM lats s, (SELECT DISTINCT lat FROM grid_template) t
    WHERE t.lat BETWEEN (SELECT min(lat) FROM lats) AND (SELECT max(lat) FROM lats)
), column_weights AS (
    SELECT ix, t.lon, 1 - abs(t.lon - s.lon) / (SELECT (max(lon) - min(lon)) / (count(*) - 1) FROM lons) AS wx
    FROM lons s, (SELECT DISTINCT lon FROM grid_template) t
    WHERE t.lon BETWEEN (SELECT min(lon) FROM lons) AND (SELECT max(lon) FROM lons)
), interpolated AS (
    SELECT month_start, fire_type, lat, lon, if(count(amount) = count(*), sum(amount * wy * wx), NULL) AS amount
    FROM assemble_monthly_grid JOIN row_weights USING (iy) JOIN column_weights USING (ix)
    WHERE var_name = 'DM' AND wy > 0 AND wx > 0
    GROUP BY ALL
)
SELECT * FROM interpolated WHERE amount IS DISTINCT FROM 0
