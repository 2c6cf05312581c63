-- Entry table: the integer key of every word record, repeated records included.
SELECT TRY_CAST(regexp_extract(xml, '<ent_seq>([\s\S]*?)</ent_seq>', 1) AS BIGINT) AS id
FROM word_xml
