"""DuckDB reference SQL for ``fleetlog.llm.queries``, without indexes, sketches or prefilters."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def _ngrams_sql(size: str) -> str:
    """Build a SQL expression that lists all n-grams of length ``size`` in ``words``."""
    ngram = f"array_to_string(words[i : i + {size} - 1], ' ')"
    return f"list_transform(range(1, len(words) - {size} + 2), lambda i: {ngram})"


_ALPHANUMERIC_WORDS = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WHITESPACE_SPLIT_WORDS = (
    rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x20\x09-\x0D]+')"
)

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id::VARCHAR AS item_id, size, unnest({_ngrams_sql("size")}) AS phrase
    FROM items WHERE size > 0
), places AS (
    SELECT doc_id, size, unnest({_ngrams_sql("size")}) AS phrase,
           unnest(range(len(words) - size + 1)) AS start
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM places JOIN windows USING (size, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, count(DISTINCT item_id) AS hit_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(hit_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       hit_words IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
members AS (
    SELECT DISTINCT doc_id, unnest({_ngrams_sql("least(len(words), 3)")}) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM docs LEFT JOIN members USING (doc_id) GROUP BY doc_id
), sized AS (FROM members JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM docs
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_NEIGHBOURS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
      AND len(list_filter(embedding, lambda value: value != 0)) > 0
), pairs AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_distance(asking.vector, other.vector) AS score
    FROM vectors asking JOIN vectors other
      ON len(asking.vector) = len(other.vector) AND asking.vec_id != other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank,
       vec_id, score
FROM pairs QUALIFY rank <= 10
"""

KEPT_LINES = rf"""
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM docs),
keyed AS (
    SELECT *,
           regexp_replace({_ascii_lower_sql("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM numbered
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id = keeper, true) AS stays FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

# Five hex digits make four base32 digits.
_BASE32_DIGIT = f"""
    '{ascii_uppercase}234567'[
        ((('0x' || substr(sha1, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31) + 1
    ]
"""

ARCHIVED_PAGES = f"""
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
described AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS sha1,
           nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i: {_BASE32_DIGIT}), '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM described
"""
