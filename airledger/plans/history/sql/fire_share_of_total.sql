-- The part of each total that comes from fires.
SELECT country, em, yr,
       sum(amount) FILTER (origin = 'inventory') AS inventory_mt,
       sum(amount) FILTER (origin = 'fire') AS fire_mt,
       if(inventory_mt >= 0, fire_mt / nullif(inventory_mt + fire_mt, 0), NULL) AS fire_share,
       if(fire_mt > 0, first(sector ORDER BY amount DESC, sector) FILTER (origin = 'fire'), NULL) AS main_fire_sector
FROM build_national_history
GROUP BY country, em, yr
