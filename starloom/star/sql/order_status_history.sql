WITH flagged AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS changed
    FROM distinct_updates WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
), numbered AS (
    SELECT *, count(*) FILTER (changed)
        OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS version_no
    FROM flagged
)
SELECT order_id, version_no, status, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS update_count
FROM numbered GROUP BY order_id, version_no, status
