-- Tag vocabulary from the DTD lines: entity lines numbered within the section opened by the latest section comment.
WITH lines AS (
    SELECT
        line_no,
        CASE WHEN regexp_matches(line, '^\s*<!--\s*<([^>]+)>.*\bentities\s*-->\s*$')
             THEN regexp_extract(line, '^\s*<!--\s*<([^>]+)>.*\bentities\s*-->\s*$', 1) END AS section,
        CASE WHEN regexp_matches(line, '^\s*<!ENTITY\s+(\S+)\s+"([^"]*)"\s*>\s*$')
             THEN regexp_extract(line, '^\s*<!ENTITY\s+(\S+)\s+"([^"]*)"\s*>\s*$', 1) END AS name,
        regexp_extract(line, '^\s*<!ENTITY\s+(\S+)\s+"([^"]*)"\s*>\s*$', 2) AS description
    FROM tag_dtd
),
opened AS (
    SELECT *, max(CASE WHEN section IS NOT NULL THEN line_no END)
                  OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opened_at
    FROM lines
)
SELECT s.section AS type,
       CAST(row_number() OVER (PARTITION BY o.opened_at ORDER BY o.line_no) AS INTEGER) AS id,
       o.name,
       o.description
FROM opened o
JOIN lines s ON s.line_no = o.opened_at
WHERE o.name IS NOT NULL
