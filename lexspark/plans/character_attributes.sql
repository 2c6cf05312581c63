-- First literal, stroke count, frequency and level of every character record.
SELECT
    regexp_extract(xml, '<literal>([\s\S]*?)</literal>', 1) AS id,
    TRY_CAST(NULLIF(regexp_extract(xml, '<stroke_count>([\s\S]*?)</stroke_count>', 1), '') AS INTEGER) AS stroke_count,
    TRY_CAST(NULLIF(regexp_extract(xml, '<freq>([\s\S]*?)</freq>', 1), '') AS INTEGER) AS freq,
    TRY_CAST(NULLIF(regexp_extract(xml, '<jlpt>([\s\S]*?)</jlpt>', 1), '') AS INTEGER) AS jlpt
FROM char_xml
