-- The ten files of the current release.
SELECT file_path, header_line
FROM source_files
JOIN reported_species ON file_path = 'inventory/data_raw/' || em || '_INV_emissions_by_country_sector_v2024_07_08.csv'
