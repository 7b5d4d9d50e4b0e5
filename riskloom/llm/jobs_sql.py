"""Simple DuckDB reference queries for testing the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
WITH normalised AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)
"""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
  VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
         ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
  SELECT row_number() OVER () AS row_no, page_id, url,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, url, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

BOILERPLATE_FREE_TEXTS = r"""
WITH numbered AS (SELECT row_number() OVER () AS row_no, *, string_split(coalesce(text, ''), chr(10)) AS parts
                  FROM documents),
lines AS (
  SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS trimmed
  FROM (SELECT row_no, doc_id, source, length(text) AS n_chars, unnest(parts) AS line,
               generate_subscripts(parts, 1) AS line_no
        FROM numbered)),
judged AS (SELECT *, trimmed <> '' AND count(DISTINCT [source]) OVER (PARTITION BY trimmed) >= 5 AS is_boilerplate
           FROM lines),
cleaned AS (
  SELECT doc_id, n_chars, count(*) FILTER (is_boilerplate) AS n_removed_lines,
         coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS kept_text
  FROM judged GROUP BY row_no, doc_id, n_chars)
SELECT doc_id, CASE WHEN n_chars IS NOT NULL THEN kept_text END AS text, n_removed_lines,
       coalesce(n_chars - length(kept_text), 0) AS n_removed_chars
FROM cleaned
"""
