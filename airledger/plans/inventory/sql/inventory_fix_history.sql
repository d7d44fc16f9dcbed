-- Every version of each corrected row.
SELECT series_id, yr, (count(fix_id) OVER in_time)::INT AS version_no, fix_id, amount, op = 'delete' AS is_deleted,
       issued_at AS valid_from, lead(issued_at) OVER in_time AS valid_to
FROM value_versions
WINDOW in_time AS (PARTITION BY series_id, yr ORDER BY issued_at NULLS FIRST, fix_id)
QUALIFY count(fix_id) OVER (PARTITION BY series_id, yr) > 0
