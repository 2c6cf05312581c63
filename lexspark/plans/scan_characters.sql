-- Per character record: its literal and how many reading and meaning elements it holds.
SELECT
    rec_no,
    regexp_extract(xml, '<literal>([\s\S]*?)</literal>', 1) AS literal,
    CAST(len(regexp_extract_all(xml, '<reading[\s>/]')) AS INTEGER) AS n_reading,
    CAST(len(regexp_extract_all(xml, '<meaning[\s>/]')) AS INTEGER) AS n_meaning
FROM char_xml
