-- World totals of each origin, their sum and its running sum.
WITH totals AS (
    SELECT em, 'Mt ' || em || '/yr' AS unit, yr,
           sum(amount) FILTER (origin = 'inventory') AS inventory_mt,
           sum(amount) FILTER (origin = 'fire') AS fire_mt,
           inventory_mt + fire_mt AS total_mt
    FROM both_origins
    GROUP BY em, yr
)
SELECT *, if(total_mt IS NULL, NULL, sum(total_mt) OVER (PARTITION BY em ORDER BY yr)) AS cumulative_mt FROM totals
