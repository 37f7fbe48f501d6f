"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

BOILERPLATE_REMOVAL = """
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, string_split(coalesce(text, ''), chr(10)) AS split
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT row_no, source, unnest(split) AS line, generate_subscripts(split, 1) AS line_no
        FROM numbered
    )
), spread AS (
    SELECT bare, bare <> '' AND count(DISTINCT [source]) >= 5 AS is_boilerplate
    FROM lines GROUP BY bare
), cleaned AS (
    SELECT row_no,
           count(*) FILTER (is_boilerplate) AS n_removed,
           string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate) AS kept
    FROM lines JOIN spread USING (bare) GROUP BY row_no
)
SELECT doc_id,
       if(text <> '', len(split), 0) AS n_lines,
       n_removed,
       if(text IS NULL, NULL, coalesce(kept, '')) AS text
FROM numbered JOIN cleaned USING (row_no)
"""
