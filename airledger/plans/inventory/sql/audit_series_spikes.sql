-- Values more than ten times, or less than a tenth of, the median of their neighbours.
WITH used AS (
    SELECT DISTINCT series_id, yr, amount FROM inventory_values WHERE amount > 0 AND NOT isnan(amount)
), compared AS (
    SELECT v.series_id, v.yr, v.amount, median(n.amount) AS typical, count(*)::INT AS n_neighbours
    FROM used v JOIN used n ON n.series_id = v.series_id AND abs(n.yr - v.yr) BETWEEN 1 AND 3
    GROUP BY ALL
)
SELECT *, if(amount > typical, 'high', 'low') AS direction
FROM compared
WHERE n_neighbours >= 3 AND (amount > 10 * typical OR amount < typical / 10)
