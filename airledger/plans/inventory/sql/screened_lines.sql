-- Every inventory line, split by its file's header, with the first fault of its form or its labels.
WITH split AS (
    SELECT line_id, file_path, line_text, header_line,
           [
               [
                   if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
               ]
               FOR text IN [header_line, line_text]
           ] AS texts,
           texts[1] AS header,
           texts[2] AS fields
    FROM inventory_lines LEFT JOIN source_files USING (file_path)
)
SELECT line_id, file_path, line_text, header[5:] AS year_fields, fields[5:] AS value_fields,
       nullif(fields[list_position(header[:4], 'em')], '') AS em,
       nullif(fields[list_position(header[:4], 'country')], '') AS country,
       nullif(fields[list_position(header[:4], 'sector')], '') AS sector,
       nullif(fields[list_position(header[:4], 'units')], '') AS units,
       CASE
           WHEN header_line IS NULL THEN 'no_header'
           WHEN line_text = '' THEN 'blank'
           WHEN len(fields) <> len(header) THEN 'field_count'
           WHEN false IN [regexp_full_match(f, '|NA|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR f IN fields[5:]]
               THEN 'bad_number'
           WHEN em IS NULL OR country IS NULL OR sector IS NULL OR units IS NULL THEN 'null_label'
           WHEN country = 'World' THEN 'reserved_country'
           WHEN units NOT LIKE 'kt%' THEN 'bad_unit'
       END AS reason
FROM split
