-- The fire report with organic compounds as carbon.
SELECT model, scenario, country, variable, unit, yr, amount FROM fire_reports WHERE voc_unit = 'kg C'
