-- The sums on which the two releases differ.
SELECT em, country, sector, yr,
       CASE WHEN old_kt IS NULL THEN 'added' WHEN new_kt IS NULL THEN 'removed' ELSE 'revised' END AS status,
       old_kt, new_kt
FROM paired_totals
WHERE coalesce(abs(old_kt - new_kt) > 0.001 * greatest(abs(old_kt), abs(new_kt)), true)
