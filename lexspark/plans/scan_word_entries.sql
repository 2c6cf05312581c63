-- Per word record: its key text and how many spelling, reading and sense elements it holds.
SELECT
    rec_no,
    CASE WHEN regexp_matches(xml, '<ent_seq>') THEN regexp_extract(xml, '<ent_seq>([\s\S]*?)</ent_seq>', 1) END AS ent_seq,
    CAST(len(regexp_extract_all(xml, '<k_ele[\s>/]')) AS INTEGER) AS n_k_ele,
    CAST(len(regexp_extract_all(xml, '<r_ele[\s>/]')) AS INTEGER) AS n_r_ele,
    CAST(len(regexp_extract_all(xml, '<sense[\s>/]')) AS INTEGER) AS n_sense
FROM word_xml
