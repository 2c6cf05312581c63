-- Radicals numbered by ascending stroke count, ties by id.
WITH seed_characters AS (
    SELECT
        regexp_extract(xml, '<literal>([\s\S]*?)</literal>', 1) AS id,
        TRY_CAST(NULLIF(regexp_extract(xml, '<stroke_count>([\s\S]*?)</stroke_count>', 1), '') AS INTEGER) AS stroke_count,
        TRY_CAST(NULLIF(regexp_extract(xml, '<freq>([\s\S]*?)</freq>', 1), '') AS INTEGER) AS freq,
        TRY_CAST(NULLIF(regexp_extract(xml, '<jlpt>([\s\S]*?)</jlpt>', 1), '') AS INTEGER) AS jlpt
    FROM char_xml
    UNION ALL
    SELECT id, stroke_count, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)
    FROM (VALUES ('｜', 1), ('ノ', 1), ('ハ', 2), ('マ', 2), ('ユ', 2), ('ヨ', 3)) AS seeds(id, stroke_count)
),
radical AS (SELECT id, stroke_count FROM seed_characters WHERE id IN (SELECT radical FROM radical_map))
SELECT CAST(row_number() OVER (ORDER BY stroke_count ASC NULLS FIRST, id) AS BIGINT) AS position, id, stroke_count
FROM radical
