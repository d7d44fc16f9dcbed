-- The fire job's intermediate table.
SELECT country, fire_type, em, 'kt ' || substance AS unit, yr, amount FROM country_emissions WHERE voc_unit = 'kg VOC'
