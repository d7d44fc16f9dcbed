-- The fire report with organic compounds by their mass.
SELECT model, scenario, country, variable, unit, yr, amount FROM fire_reports WHERE voc_unit = 'kg VOC'
