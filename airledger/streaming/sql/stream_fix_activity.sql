-- Fixes per country in the seven days from each midnight.
SELECT country, issued_at::DATE - days_back::INT AS window_start,
       count(*) AS n_fixes,
       count(*) FILTER (op = 'delete') AS n_deletes,
       count(*) FILTER (received_at > issued_at + INTERVAL 24 HOURS) AS n_late,
       max(floor((epoch_us(received_at) - epoch_us(issued_at)) / 1e6))::BIGINT AS max_delay_s
FROM (SELECT DISTINCT * FROM inventory_fixes WHERE country IS NOT NULL), range(7) AS days(days_back)
GROUP BY ALL
