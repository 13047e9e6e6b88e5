-- uses: union_branches
SELECT
    lead_id, deal_id, deal_task_id, comment_id, user_id, first_name, last_name,
    last_active_date AS user_comment_last_active_date, created_at AS user_comment_created_at
FROM union_branches LEFT JOIN staff_users ON id = user_id
