-- Each year's dry matter at four stages of the fire job.
WITH stages AS (
    SELECT 1 AS stage, yr, dm * area_m2 AS kg FROM unsplit_dry_matter WHERE folder = 'data_raw'
    UNION ALL
    SELECT 2, year(month_start), amount * area_m2
    FROM assemble_monthly_grid JOIN source_cells USING (iy, ix)
    WHERE var_name = 'DM'
    UNION ALL
    SELECT 3, year(month_start), amount * area_m2 FROM regrid_bilinear JOIN target_cells USING (lat, lon)
    UNION ALL
    SELECT 4, year(month_start), dm_kg FROM country_monthly_dry_matter
)
SELECT y.yr,
       coalesce(sum(kg) FILTER (stage = 1), 0) AS source_kg,
       coalesce(sum(kg) FILTER (stage = 2), 0) AS split_kg,
       coalesce(sum(kg) FILTER (stage = 3), 0) AS regridded_kg,
       coalesce(sum(kg) FILTER (stage = 4), 0) AS attributed_kg
FROM fire_years y LEFT JOIN stages s ON s.yr = y.yr
GROUP BY y.yr
