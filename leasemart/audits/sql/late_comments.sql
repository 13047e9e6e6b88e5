SELECT *, epoch(newest_before - created_at) / 3600 AS hours_behind
FROM (
    SELECT
        id AS comment_id, deal_id, created_at,
        max(created_at) OVER (PARTITION BY deal_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS newest_before
    FROM deal_comments
    WHERE deal_id IS NOT NULL
)
WHERE created_at < newest_before
