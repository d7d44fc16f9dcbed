-- Each country's yearly kt of each species.
SELECT em, country, yr, sum(amount) AS amount_kt
FROM reportable_values
GROUP BY ALL
