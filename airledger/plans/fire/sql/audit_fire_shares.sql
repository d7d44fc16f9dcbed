-- Burning cells whose shares are missing or don't add up to 1.
WITH sums AS (
    SELECT month_start, var_name, iy, ix, value AS amount,
           coalesce(sum(share), 0) AS share_sum, (count(*) - count(share))::INT AS n_missing
    FROM cells_with_shares
    WHERE value > 0 AND fire_type IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, var_name, iy, ix,
       CASE
           WHEN n_missing > 0 THEN 'missing'
           WHEN share_sum = 0 THEN 'none'
           WHEN share_sum < 0.999 THEN 'under'
           WHEN share_sum > 1.001 THEN 'over'
       END AS problem,
       amount, share_sum, n_missing
FROM sums
WHERE problem IS NOT NULL
