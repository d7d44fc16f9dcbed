-- Each stored row once, and each fix with a known op once.
SELECT DISTINCT series_id, yr, em, country, sector, units, if(isnan(amount), NULL, amount) AS amount,
       NULL::BIGINT AS fix_id, 'set' AS op, NULL::TIMESTAMP AS issued_at, NULL::TIMESTAMP AS received_at
FROM inventory_values
UNION
SELECT series_id, yr, em, country, sector, units, if(op = 'set', if(isnan(amount), NULL, amount), NULL),
       fix_id, op, issued_at, received_at
FROM inventory_fixes
WHERE op IN ('set', 'delete')
