"""DuckDB SQL reference queries for the similarity jobs, computed from all-pairs overlap."""

WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {WORDS.format("lower(coalesce(text, ''))")} AS words FROM documents),
shingled AS (
    SELECT doc_id, list_distinct(
        [hash(words[n : n + 4]) FOR n IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingles
    FROM worded
),
holding AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
link AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM holding a JOIN holding b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, link.other FROM reach JOIN link ON link.doc_id = reach.other
)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) FROM link WHERE link.doc_id = reach.doc_id) AS n_links
FROM reach GROUP BY doc_id
"""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(line, '[^ \t\r]+')) AS words
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
),
holding AS (SELECT place, len(words) AS size, unnest(words) AS word FROM numbered),
repeated AS (
    SELECT a.place
    FROM holding a JOIN holding b ON a.word = b.word AND b.place < a.place
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.place, b.place, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)
),
judged AS (SELECT *, place IN (SELECT place FROM repeated) AS goes FROM numbered)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text,
       count(*) FILTER (goes) AS n_removed_lines
FROM judged GROUP BY doc_id
UNION ALL SELECT doc_id, NULL, 0 FROM documents WHERE text IS NULL
"""
