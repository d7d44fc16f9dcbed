-- The reporting sector of each fire type.
SELECT *
FROM (
    VALUES ('AGRI', 'Agricultural Waste Burning'), ('BORF', 'Forest Burning'), ('DEFO', 'Forest Burning'),
           ('PEAT', 'Peat Burning'), ('SAVA', 'Grassland Burning'), ('TEMF', 'Forest Burning')
) AS sectors(fire_type, sector)
