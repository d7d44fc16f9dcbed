-- Monthly cells by fire type that are missing or not zero.
SELECT month_start, var_name, coalesce(c.fire_type, 'ALL') AS fire_type, iy, ix,
       if(c.fire_type IS NULL, value, value * share) AS amount,
       CASE var_name WHEN 'DM' THEN 'kg DM m-2 / month' WHEN 'C' THEN 'g C m-2 / month' END AS unit
FROM cells_with_shares c
WHERE amount IS DISTINCT FROM 0
