-- uses: activity
SELECT
    lead_id, deal_id, seq_no, deal_task_id, task_id, task_status,
    comment_id, user_id, comment_status, comment_created_at, is_current
FROM activity
