-- Three greenhouse gases in Mt of CO2-equivalent.
SELECT country, yr,
       sum(amount) FILTER (em = 'CO2') / 1000 AS co2_mt,
       sum(amount) FILTER (em = 'CH4') / 1000 * 27.9 AS ch4_mt,
       sum(amount) FILTER (em = 'N2O') / 1000 * 273 AS n2o_mt,
       list_sum([co2_mt, ch4_mt, n2o_mt]) AS total_mt,
       count(DISTINCT em) = 3 AS is_complete
FROM reportable_values
WHERE em IN ('CO2', 'CH4', 'N2O')
GROUP BY country, yr
