-- Provisional months above their cell's final record.
WITH records AS (
    SELECT iy, ix, max(dm) AS highest FROM burning_cells WHERE NOT ends_with(file_path, '_beta.hdf5') GROUP BY iy, ix
)
SELECT month_start, iy, ix, dm, coalesce(highest, 0) AS record_dm, highest IS NULL AS first_fire
FROM burning_cells LEFT JOIN records USING (iy, ix)
WHERE ends_with(file_path, '_beta.hdf5') AND dm > record_dm
