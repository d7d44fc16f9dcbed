-- A summary of each label column.
WITH counts AS (
    SELECT label_name, text, count(*) AS n
    FROM (
        SELECT unnest(['em', 'country', 'sector', 'units']) AS label_name, unnest([em, country, sector, units]) AS text
        FROM inventory_values
    )
    GROUP BY ALL
    UNION ALL
    SELECT unnest(['em', 'country', 'sector', 'units']), NULL, 0
)
SELECT label_name,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS n_null,
       count(text) AS n_distinct,
       min(text) AS min_label,
       max(text) AS max_label,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_label,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_rows
FROM counts
GROUP BY label_name
