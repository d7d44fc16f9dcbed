-- Sums with the members of each group of countries merged.
SELECT em, coalesce(merged, v.country) AS country, sector, units, yr,
       coalesce(sum(amount), 0) AS amount, count(DISTINCT v.country) AS n_members
FROM labelled_values v LEFT JOIN merged_codes USING (country)
GROUP BY ALL
