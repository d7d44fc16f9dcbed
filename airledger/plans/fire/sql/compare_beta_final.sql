-- Each month of an incoming file against the raw file of its year.
WITH months AS (
    SELECT make_date(yr, unnest(range(1, 13)), 1) AS month_start
    FROM fire_years
    WHERE yr IN (SELECT yr FROM raster_cells WHERE folder = 'incoming')
), cells AS (
    SELECT month_start, area_m2, o.dm AS old_dm, n.dm AS new_dm
    FROM burning_cells o
    FULL JOIN (SELECT * FROM unsplit_dry_matter WHERE folder = 'incoming' AND dm > 0) n
        USING (month_start, iy, ix, area_m2)
)
SELECT month_start,
       coalesce(sum(old_dm * area_m2), 0) AS old_kg,
       coalesce(sum(new_dm * area_m2), 0) AS new_kg,
       count(old_dm) FILTER (new_dm IS NULL) AS n_lost,
       count(new_dm) FILTER (old_dm IS NULL) AS n_gained,
       count(*) FILTER (old_dm <> new_dm) AS n_changed,
       count(*) FILTER (old_dm = new_dm) AS n_same
FROM months LEFT JOIN cells USING (month_start)
GROUP BY month_start
