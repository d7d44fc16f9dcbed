-- Yearly Mt by five-degree band, from the source cells.
SELECT year(month_start)::INT AS yr, (floor(lat / 5) * 5)::INT AS band_south, fire_type, em,
       sum(amount * area_m2 * factor) / 1e9 AS amount_mt
FROM assemble_monthly_grid JOIN source_cells USING (iy, ix) JOIN prepare_factors USING (fire_type)
WHERE var_name = 'DM' AND amount > 0 AND voc_unit = 'kg VOC'
GROUP BY ALL
