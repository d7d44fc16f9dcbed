-- Labels and years with more than one row.
SELECT em, country, sector, units, yr,
       count(*) AS n_rows,
       count(DISTINCT series_id) AS n_series,
       count(*) FILTER (is_copy) AS n_copies,
       coalesce(sum(amount) FILTER (is_copy), 0) AS excess_amount
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, yr) > 1 AS is_copy FROM labelled_values)
GROUP BY ALL
HAVING count(*) > 1
