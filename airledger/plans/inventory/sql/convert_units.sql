-- Every value in Mt per year, where its unit has a known mass prefix.
SELECT series_id, yr, em,
       coalesce('Mt ' || trim(units[length(mass) + 1:], ' ') || '/yr', units) AS unit,
       if(isnan(amount), NULL, amount) * coalesce(factor, 1) AS amount,
       CASE WHEN units IS NULL THEN 'no_unit' WHEN mass IS NULL THEN 'unknown_unit' ELSE 'converted' END AS status
FROM inventory_values
LEFT JOIN (VALUES ('kg', 1e-9), ('t', 1e-6), ('kt', 1e-3), ('Gg', 1e-3), ('Mt', 1e0), ('Tg', 1e0))
    AS masses(mass, factor) ON starts_with(units, mass)
