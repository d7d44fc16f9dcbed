-- The stored sums, extended by the current release's scaled to them.
WITH ratios AS (
    SELECT em, country, sector, sum(old_kt) / sum(new_kt) AS overlap_ratio
    FROM paired_totals
    WHERE old_kt IS NOT NULL AND new_kt IS NOT NULL
    GROUP BY ALL
    HAVING sum(old_kt) > 0 AND sum(new_kt) > 0
)
SELECT em, country, sector, yr,
       coalesce(old_kt, new_kt * coalesce(overlap_ratio, 1)) AS amount_kt,
       if(old_kt IS NULL, 'spliced', 'stored') AS origin,
       coalesce(overlap_ratio, 1) AS ratio
FROM paired_totals LEFT JOIN ratios USING (em, country, sector)
