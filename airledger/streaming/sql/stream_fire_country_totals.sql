-- The positive rows of the fire job's intermediate table.
SELECT country, fire_type, em, yr, amount AS amount_kt FROM grid_to_country WHERE amount > 0
