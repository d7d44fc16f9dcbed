-- The flagged rows of the species sheet, without their aliases.
SELECT regexp_replace(species_name, '^(\w+) *\(.*\)$', '\1') AS species,
       nullif(carbon_weight / nullif(molecular_weight, 0), 'NaN'::DOUBLE) AS carbon_share
FROM species_sheet
WHERE nmvoc_flag = 'y'
