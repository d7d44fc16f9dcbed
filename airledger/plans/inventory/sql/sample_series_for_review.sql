-- The series whose stretch holds one of fifty evenly spaced marks.
WITH sizes AS (
    SELECT em, series_id, sum(abs(amount)) AS size_kt FROM reportable_values GROUP BY ALL HAVING size_kt > 0
), stretches AS (
    SELECT *, sum(size_kt) OVER (PARTITION BY em ORDER BY series_id) AS ends_at,
           sum(size_kt) OVER (PARTITION BY em) AS whole
    FROM sizes
)
SELECT em, series_id, size_kt, count(*)::INT AS n_marks
FROM stretches
JOIN range(1, 51) AS marks(k) ON (k - 0.5) / 50 * whole >= ends_at - size_kt AND (k - 0.5) / 50 * whole < ends_at
GROUP BY ALL
