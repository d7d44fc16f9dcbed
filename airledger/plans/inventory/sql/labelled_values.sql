-- The stored values that have all four labels, with NaN as null.
SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount)
FROM inventory_values
WHERE em IS NOT NULL AND country IS NOT NULL AND sector IS NOT NULL AND units IS NOT NULL
