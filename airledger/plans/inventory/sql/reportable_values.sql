-- The stored values that may enter a total.
SELECT *
FROM inventory_values
WHERE em IS NOT NULL AND sector IS NOT NULL AND country <> 'World' AND units LIKE 'kt%' AND NOT isnan(amount)
