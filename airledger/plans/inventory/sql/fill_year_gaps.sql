-- Each series from its first to its last known year, with straight lines across the gaps.
WITH known AS (
    SELECT DISTINCT series_id, yr, amount FROM inventory_values WHERE NOT isnan(amount)
), years AS (
    SELECT series_id, unnest(generate_series(min(yr), max(yr)))::INT AS yr FROM known GROUP BY series_id
)
SELECT y.series_id, y.yr,
       if(a.yr = b.yr, a.amount, (a.amount * (b.yr - y.yr) + b.amount * (y.yr - a.yr)) / (b.yr - a.yr)) AS amount,
       greatest(b.yr - a.yr - 1, 0) AS gap_years
FROM years y
ASOF JOIN known a ON y.series_id = a.series_id AND y.yr >= a.yr
ASOF JOIN known b ON y.series_id = b.series_id AND y.yr <= b.yr
