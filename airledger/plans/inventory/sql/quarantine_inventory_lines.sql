-- The lines that cannot be used.
SELECT line_id, file_path, coalesce(reason, 'unmapped_sector') AS reason, line_text
FROM screened_lines
WHERE reason IS NOT NULL OR sector NOT IN (SELECT sector FROM sector_pairs)
