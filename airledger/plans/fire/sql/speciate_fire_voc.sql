-- Yearly kt of each organic compound by country.
SELECT country, species AS compound, year(month_start)::INT AS yr, sum(dm_kg * factor) / 1e6 AS amount_kt, n_listed
FROM country_monthly_dry_matter
JOIN factor_table USING (fire_type)
JOIN (SELECT species, count(*) AS n_listed FROM voc_members GROUP BY species) USING (species)
GROUP BY ALL
