"""Independent DuckDB SQL reference implementations, used by tests to verify query results."""

_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_COPY_GROUPS = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(coalesce({_LOWER}, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
placed AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY i <= greatest(n - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS size, sha256(coalesce(html, '')) AS digest
    FROM pages
),
firsts AS (
    SELECT *,
        if(size >= 100, nullif(min(page_id) OVER (PARTITION BY digest), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, size AS payload_bytes, digest AS payload_digest,
    if(first IS NULL, 'response', 'revisit') AS record_type, first AS refers_to
FROM firsts
"""

_WORDS = (
    rf"regexp_extract_all(coalesce({_LOWER}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_WORDS} AS w, least(len(w), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, w[i:i + width - 1] AS words
    FROM items, range(1, len(w) - width + 2) AS starts(i)
    WHERE width > 0
),
docs AS (SELECT doc_id, {_WORDS} AS w FROM documents),
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM docs),
ahead AS (
    SELECT doc_id, i, list(word) OVER ten AS following
    FROM placed
    WINDOW ten AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
stretches AS (
    SELECT doc_id, i, width, following[1:width] AS words
    FROM ahead, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + width)) AS place
    FROM stretches JOIN windows USING (width, words)
),
summed AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN summed USING (doc_id)
"""
