-- uses: user_performance
SELECT
    deal_comment_user_id AS user_id, user_comment_created_at AS account_created_at, count(DISTINCT deal_id) AS n_deals,
    count(DISTINCT deal_id) FILTER (task_created_at < user_comment_created_at) AS n_inherited,
    min(task_created_at) AS oldest_task_at, n_inherited / n_deals AS inherited_share
FROM user_performance
GROUP BY user_id, account_created_at
HAVING n_inherited > 0
