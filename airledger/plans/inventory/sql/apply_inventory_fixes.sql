-- The last version of every row that isn't deleted.
SELECT series_id, yr, em, country, sector, units, amount, fix_id
FROM value_versions
QUALIFY row_number() OVER (PARTITION BY series_id, yr ORDER BY issued_at DESC NULLS LAST, fix_id DESC) = 1
    AND op = 'set'
