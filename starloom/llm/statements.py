"""DuckDB reference queries for some of the jobs. Tests compare the job output against them."""

ARCHIVED_PAGES = r"""
WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        CAST(CAST(unhex(sha1(coalesce(html, ''))) AS BIT) AS VARCHAR) AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || substr(bits, place, 5) AS INTEGER)]
            FOR place IN range(1, 160, 5)
        ],
        ''
    ) AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM payloads
"""

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
),
keyed AS (
    SELECT
        *,
        translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS line_key
    FROM lines
),
judged AS (
    SELECT
        *,
        length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""
