-- The pairs of species and unit that are only found or only wanted.
WITH found AS (
    SELECT em, 'Mt ' || trim(regexp_replace(units || '/yr', '^kt', ''), ' ') AS unit, count(*) AS n_rows
    FROM inventory_values
    WHERE em IS NOT NULL AND units IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT em, 'Mt ' || em || '/yr' AS unit FROM reported_species WHERE em <> 'N2O'
)
SELECT em, unit, 'found_only' AS side, n_rows FROM found ANTI JOIN wanted USING (em, unit)
UNION ALL
SELECT em, unit, 'wanted_only', 0 FROM wanted ANTI JOIN found USING (em, unit)
