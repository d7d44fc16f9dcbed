-- The nearest claimed cell's owner for each cell, by trying them all.
WITH owners AS (
    SELECT ty, tx, first(iso ORDER BY weight DESC, iso) AS iso FROM load_country_mask GROUP BY ty, tx
), distances AS (
    SELECT lat, lon, iso, abs(c.ty - o.ty) + abs(c.tx - o.tx) AS n_steps FROM target_cells c LEFT JOIN owners o ON true
)
SELECT lat, lon, first(iso ORDER BY n_steps, iso) AS iso, min(n_steps) AS n_steps FROM distances GROUP BY lat, lon
