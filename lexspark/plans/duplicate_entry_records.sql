-- Entry keys held by several word records, with the first record and whether all copies are identical.
WITH keyed AS (
    SELECT rec_no, xml, regexp_extract(xml, '<ent_seq>([\s\S]*?)</ent_seq>', 1) AS ent_seq
    FROM word_xml
    WHERE regexp_matches(xml, '<ent_seq>')
)
SELECT ent_seq, count(*) AS copies, min(rec_no) AS first_rec_no, min(xml) = max(xml) AS identical
FROM keyed
GROUP BY ent_seq
HAVING count(*) > 1
