"""Brute-force DuckDB reference queries for the jobs in ``queries``, where expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

from steadyk.llm.queries import URL_RULES

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS w FROM documents),
shingles AS MATERIALIZED (
  SELECT doc_id, unnest(list_distinct(list_transform(
    range(greatest(len(w) - 4, 1)), lambda i: array_to_string(w[i + 1 : i + 5], ' ')))) AS shingle
  FROM words WHERE len(w) > 0
),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS MATERIALIZED (
  SELECT a, b FROM (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
  ) JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
  WHERE 100 * shared >= 75 * (x.n + y.n - shared)
),
reached(doc_id, a) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links USING (a)
)
SELECT doc_id, n AS n_shingles, min(a) AS component_id, doc_id = min(a) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

TOP_MATCHES_SQL = """
WITH vectors AS MATERIALIZED (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         coalesce(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])), 0) AS score
  FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 5
"""

URL_VERDICTS_SQL = f"""
WITH rules(ruling, domain, prefix) AS (VALUES {', '.join(map(str, URL_RULES))}),
places AS (
  SELECT page_id, translate(part.host, '{ascii_uppercase}', '{ascii_lowercase}') AS host, part.path
  FROM (
    SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part
    FROM pages
  )
)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(ruling, CASE WHEN host = '' THEN 'block' ELSE 'allow' END) AS verdict
FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Covers the ``source_mix`` columns that do not depend on which documents are sampled.
SOURCE_TARGETS_SQL = f"""
WITH sized AS (
  SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL})) AS size FROM documents
),
sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
         [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
  FROM sized GROUP BY source
),
levels AS (
  SELECT (2 * sum(source_size) OVER open - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER open
         AS level
  FROM sources WINDOW open AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# Covers the ``license_scan`` columns derived from the three base phrases.
BASE_PHRASES_SQL = rf"""
WITH words AS (
  SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM documents
),
placed AS (
  SELECT doc_id, len(w) AS n_words, list_filter(list_transform(w, lambda word, i: {{
    start: i - 1,
    label: CASE WHEN word = 'cc' AND w[i + 1] = 'by' THEN 'cc-by'
      WHEN word = 'general' AND w[i + 1] = 'public' AND w[i + 2] = 'license' THEN 'gpl'
      WHEN word = 'all' AND w[i + 1] = 'rights' AND w[i + 2] = 'reserved' THEN 'reserved' END
  }}), lambda place: place.label IS NOT NULL) AS places
  FROM words
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].start AS first_word,
       places[-1].start AS last_word,
       array_to_string(list_sort(list_distinct([p.label FOR p IN places])), ',') AS base_labels
FROM placed
"""

# Covers the ``quality_rules`` columns up to the pass/fail result of the minimal policy.
BASE_MEASURES_SQL = f"""
WITH split AS MATERIALIZED (
  SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD_PATTERN_SQL}) AS w,
         [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
  FROM documents
),
windows AS (
  SELECT doc_id, unnest(range(len(w) - 7)) AS start,
         unnest([array_to_string(w[i + 1 : i + 8], ' ') FOR i IN range(len(w) - 7)]) AS words
  FROM split
),
repeats AS (
  SELECT doc_id, count(DISTINCT start + range) AS n
  FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(8)
  GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(array_to_string(w, '')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
