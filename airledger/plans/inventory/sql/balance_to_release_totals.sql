-- The stored sums after being scaled to the new country totals and then the new sector totals, twenty times.
WITH RECURSIVE fitted AS (
    SELECT 0 AS step, em, yr, country, sector, old_kt, new_kt, old_kt AS balanced_kt
    FROM paired_totals
    WHERE old_kt > 0 AND new_kt > 0
    UNION ALL
    SELECT step + 1, em, yr, country, sector, old_kt, new_kt,
           balanced_kt * sum(new_kt) OVER line / sum(balanced_kt) OVER line
    FROM fitted
    WHERE step < 40
    WINDOW line AS (PARTITION BY em, yr, if(step % 2 = 0, country, sector))
)
SELECT em, yr, country, sector, old_kt, balanced_kt FROM fitted WHERE step = 40
