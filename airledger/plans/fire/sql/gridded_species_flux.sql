-- Fluxes in kg per m² and second on the target grid.
SELECT em, sector, month_start, lat, lon,
       sum(amount * factor) / date_diff('second', month_start, month_start + INTERVAL 1 MONTH) AS flux
FROM regrid_bilinear JOIN prepare_factors USING (fire_type) JOIN burning_sectors USING (fire_type)
WHERE amount > 0 AND voc_unit = 'kg VOC'
GROUP BY em, sector, month_start, lat, lon
