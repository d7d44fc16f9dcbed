-- Both origins in the years they share, with World totals.
SELECT origin, coalesce(b.country, 'World') AS country, em, sector, 'Mt ' || em || '/yr' AS unit,
       yr, sum(amount) AS amount
FROM both_origins b
WHERE yr IN (SELECT yr FROM both_origins GROUP BY yr HAVING count(DISTINCT origin) = 2)
GROUP BY origin, em, sector, yr, ROLLUP (b.country)
