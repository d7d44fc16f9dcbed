-- Each national total against the same country's earlier ones.
SELECT t.em, t.country, t.yr, t.amount_kt,
       t.amount_kt / max(e.amount_kt) FILTER (e.yr = t.yr - 1 AND e.amount_kt > 0) AS growth_factor,
       avg(e.amount_kt) FILTER (e.yr >= t.yr - 4) AS mean_5y_kt,
       sum(e.amount_kt) AS cumulative_kt,
       max(e.amount_kt) AS peak_kt
FROM national_totals t JOIN national_totals e ON e.em = t.em AND e.country = t.country AND e.yr <= t.yr
GROUP BY t.em, t.country, t.yr, t.amount_kt
