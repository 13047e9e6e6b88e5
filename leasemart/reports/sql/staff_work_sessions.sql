WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
    FROM deal_comments
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no
    FROM gaps
)
SELECT
    user_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS n_comments, count(DISTINCT deal_id) AS n_deals
FROM numbered
GROUP BY user_id, session_no
