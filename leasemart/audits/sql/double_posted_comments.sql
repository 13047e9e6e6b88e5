SELECT id AS comment_id, min(id) OVER posting AS kept_id, deal_id, count(*) OVER posting AS n_copies
FROM deal_comments
WINDOW posting AS (PARTITION BY deal_id, deal_task_id, user_id, text, status, loi_reference, created_at)
QUALIFY comment_id > kept_id
