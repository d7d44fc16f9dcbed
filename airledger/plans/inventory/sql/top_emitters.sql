-- The ten largest countries of each species and year, with their rank the year before.
WITH ranked AS (
    SELECT em, yr,
           (row_number() OVER (PARTITION BY em, yr ORDER BY amount_kt DESC, country))::INT AS rank_no,
           country, amount_kt,
           amount_kt / sum(amount_kt) OVER (PARTITION BY em, yr) AS world_share
    FROM national_totals
    WHERE amount_kt > 0
)
SELECT r.*, p.rank_no AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.em = r.em AND p.country = r.country AND p.yr = r.yr - 1
WHERE r.rank_no <= 10
