-- uses: activity
SELECT lead_id, deal_id, deal_task_id, comment_id, task_status, comment_created_at
FROM activity
WHERE comment_created_at IS NOT NULL OR task_status = 'transfer'
