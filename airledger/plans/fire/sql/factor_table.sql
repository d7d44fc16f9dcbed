-- The factor file in long form, in kg per kg of dry matter.
WITH header AS (
    SELECT regexp_extract_all(line_text, '\S+')[3:] AS fire_types FROM factor_lines WHERE line_no = 16
), grams AS (
    SELECT words[1] AS species, unnest(fire_types) AS fire_type, unnest(words[2:])::DOUBLE AS grams
    FROM (SELECT regexp_extract_all(split_part(line_text, '#', 1), '\S+') AS words FROM factor_lines), header
    WHERE len(words) > 0
)
SELECT f.species, fire_type, f.grams / dm.grams AS factor
FROM grams f JOIN grams dm USING (fire_type)
WHERE dm.species = 'DM'
