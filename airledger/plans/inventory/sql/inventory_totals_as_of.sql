-- World totals from the versions received before the start of each month.
WITH dates AS (
    SELECT DISTINCT (date_trunc('month', received_at) + INTERVAL 1 MONTH)::DATE AS as_of FROM inventory_fixes
), known AS (
    SELECT *
    FROM value_versions JOIN dates ON received_at IS NULL OR received_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, series_id, yr ORDER BY issued_at DESC NULLS LAST, fix_id DESC) = 1
)
SELECT as_of, em, yr, count(*) AS n_rows, sum(amount) AS amount_kt
FROM known
WHERE em IS NOT NULL AND sector IS NOT NULL AND country <> 'World' AND units LIKE 'kt%' AND amount IS NOT NULL
GROUP BY ALL
