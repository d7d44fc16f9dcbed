-- The last fix of each series and year.
SELECT series_id, yr, fix_id, op, issued_at, amount, count(*) OVER (PARTITION BY series_id, yr) AS n_fixes
FROM value_versions
WHERE fix_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, yr ORDER BY issued_at DESC, fix_id DESC) = 1
