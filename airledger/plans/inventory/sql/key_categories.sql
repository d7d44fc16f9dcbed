-- The largest sectors that make up 95 percent of a country's emissions of a species.
WITH shares AS (
    SELECT em, country, yr, sector, sum(amount) AS amount_kt,
           abs(amount_kt) / sum(abs(amount_kt)) OVER (PARTITION BY em, country, yr) AS sector_share
    FROM reportable_values
    GROUP BY em, country, yr, sector
    HAVING amount_kt <> 0
)
SELECT em, country, yr, sector, (row_number() OVER by_size)::INT AS rank_no, amount_kt, sector_share,
       sum(sector_share) OVER by_size AS running_share
FROM shares
WINDOW by_size AS (PARTITION BY em, country, yr ORDER BY abs(amount_kt) DESC, sector)
QUALIFY running_share - sector_share < 0.95
