-- The raw total of the current release, and what is dropped from it or counted twice.
WITH screened AS (
    SELECT em, yr, amount,
           country IS NULL OR country = 'World' OR sector IS NULL AS is_bad,
           (SELECT count(*) FROM sector_pairs p WHERE p.sector = r.sector) AS n_targets
    FROM read_inventory_release r
    WHERE em IS NOT NULL AND units LIKE 'kt%' AND amount IS NOT NULL
)
SELECT em, yr,
       sum(amount) AS raw_kt,
       sum(if(is_bad, amount, 0)) AS bad_label_kt,
       sum(if(NOT is_bad AND n_targets = 0, amount, 0)) AS unmapped_kt,
       sum(if(is_bad, 0, amount * greatest(n_targets - 1, 0))) AS doubled_kt,
       sum(if(is_bad, 0, amount * n_targets)) AS reported_kt
FROM screened
GROUP BY em, yr
