-- Both origins under IAMC variables, with fires before their record set to the mean of its first ten years.
WITH first_year AS (
    SELECT min(yr) AS first_yr FROM fire_years
), usual AS (
    SELECT country, em, sector, avg(amount) AS amount
    FROM build_national_history, first_year
    WHERE origin = 'fire' AND yr < first_yr + 10
    GROUP BY ALL
), extended AS (
    SELECT country, em, sector, amount, yr FROM build_national_history
    UNION ALL
    SELECT country, gas, sector, amount, yr FROM prepare_inventory, first_year WHERE yr < first_yr
    UNION ALL
    SELECT * FROM usual, (SELECT DISTINCT yr FROM prepare_inventory, first_year WHERE yr < first_yr)
)
SELECT 'History' AS model, '2024_07_08+BURN2.1s' AS scenario, country AS region,
       concat_ws(
           '|', 'CMIP7 History|Emissions', CASE em WHEN 'SO2' THEN 'Sulfur' WHEN 'NMVOC' THEN 'VOC' ELSE em END, sector
       ) AS variable,
       'Mt ' || em || '/yr' AS unit, yr, sum(amount) AS amount
FROM extended
GROUP BY country, em, yr, ROLLUP (sector)
