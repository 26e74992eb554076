"""DuckDB reference queries defining the expected output of some jobs. Only run by tests."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT row_number() OVER () AS line, *,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT true AS is_document, doc_id AS id, coalesce(text, '') AS text FROM documents
        UNION ALL SELECT false, item_id, text FROM benchmark
    )
),
windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
        unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS wording
    FROM texts WHERE NOT is_document AND len(words) > 0
),
runs AS (
    SELECT line, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS wording
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE is_document
),
hits AS (
    SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (
        SELECT line, item_id, unnest(range(start, start + width)) AS word
        FROM runs JOIN windows USING (width, wording)
    )
    GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (line)
WHERE is_document
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(url, 'about:blank') AS url,
        strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id)
        END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to, url,
    'GET' AS request_method
FROM payloads
"""
