SELECT
    user_id, created_at::DATE - days_back::INT AS window_start, count(*) AS n_comments,
    count(*) FILTER (status = 'contacted') AS n_contacted,
    count(*) FILTER (status = 'win') AS n_won, count(*) FILTER (status = 'lose') AS n_lost
FROM (SELECT *, unnest(range(7)) AS days_back FROM (SELECT DISTINCT * EXCLUDE (id) FROM deal_comments))
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
