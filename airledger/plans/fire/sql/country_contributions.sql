-- What each target cell gives each country, per month and fire type.
SELECT iso AS country, month_start, fire_type, amount * area_m2 * weight AS dm_kg
FROM regrid_bilinear JOIN target_cells USING (lat, lon) JOIN country_mask USING (lat, lon)
WHERE NOT isnan(weight)
