-- Counts and sums of each file's lines.
WITH lines AS (
    SELECT file_path, reason, if(reason IS NULL, value_fields, []) AS fields,
           [try_cast(field AS DOUBLE) FOR field IN fields IF field NOT IN ('', 'NA', 'NaN')] AS numbers
    FROM screened_lines
)
SELECT file_path, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       sum(len(numbers))::BIGINT AS n_values, sum(len(fields) - len(numbers))::BIGINT AS n_missing,
       coalesce(sum(list_sum(numbers)), 0) AS total_kt
FROM lines
GROUP BY file_path
