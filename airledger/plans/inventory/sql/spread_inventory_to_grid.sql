-- National totals divided among each country's cells by area.
SELECT em, yr, lat, lon, sum(amount_kt * country_share) AS amount_kt, count(*) AS n_countries
FROM national_totals JOIN load_country_mask ON iso = country JOIN target_cells USING (ty, tx)
GROUP BY ALL
