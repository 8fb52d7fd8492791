"""Brute-force DuckDB reference queries for the corpus operations that can be expressed in SQL."""

from tallyhound.llm.decontamination import UNSPACED_SCRIPTS, WIDE_PUNCTUATION

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
kept AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM kept
"""

EMBEDDING_NEAR_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::double[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))
        AND (list_min(embedding) != 0 OR list_max(embedding) != 0)
),
links AS (
    SELECT a.vec_id AS src, b.vec_id AS dst FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reach(vec_id, root) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT dst, root FROM reach JOIN links ON src = vec_id WHERE root < dst
)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = vec_id) AS n_links, min(root) AS component_id,
    min(root) = vec_id AS kept
FROM reach GROUP BY vec_id
"""

_WORD = (
    f"[{UNSPACED_SCRIPTS}]|[^[:space:][:punct:]{UNSPACED_SCRIPTS}{WIDE_PUNCTUATION}]+"
)


def _build_shingles_sql(table: str, key: str, lengths_sql: str) -> str:
    return f"""(
        SELECT DISTINCT {key}, words[start:start + length - 1] AS shingle FROM (
            SELECT *, unnest(range(1, len(words) - length + 2)) AS start FROM (
                SELECT {key}, regexp_extract_all(lower(text), '{_WORD}') AS words, unnest({lengths_sql}) AS length
                FROM {table}) WHERE length > 0))"""


BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM {_build_shingles_sql("benchmark", "item_id", "[least(len(words), 5)]")}
),
matches AS (
    SELECT doc_id, count(*) / size AS share
    FROM {_build_shingles_sql("documents", "doc_id", "(SELECT list(DISTINCT len(shingle)) FROM items)")}
    JOIN items USING (shingle)
    GROUP BY doc_id, item_id, size HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""

SUFFIX_ARRAY_DEDUP = """
WITH bodies AS (SELECT doc_id, encode(coalesce(text, '')) AS body FROM documents),
starts AS (
    SELECT doc_id, start, body[start:start + 49] AS string
    FROM (SELECT *, unnest(range(1, octet_length(body) + 1)) AS start FROM bodies)
),
repeats AS (
    SELECT *, octet_length(string) = 50 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS is_repeat FROM starts
),
bytes AS (
    SELECT doc_id, start, hex(string[1:1]) AS byte, bool_or(is_repeat) OVER (w ROWS 49 PRECEDING) AS is_removed,
        coalesce(bool_or(is_repeat) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), false) AS follows_removed
    FROM repeats WINDOW w AS (PARTITION BY doc_id ORDER BY start)
)
SELECT doc_id, count(start) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND NOT follows_removed) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY start) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM bodies LEFT JOIN bytes USING (doc_id) GROUP BY doc_id
"""
