-- The species that are reported.
SELECT unnest(['BC', 'CH4', 'CO', 'CO2', 'N2O', 'NH3', 'NMVOC', 'NOx', 'OC', 'SO2']) AS em
