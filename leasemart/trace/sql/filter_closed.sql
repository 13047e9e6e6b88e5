-- uses: activity
SELECT lead_id, deal_id, deal_task_id, comment_id, comment_status, comment_created_at
FROM activity
WHERE comment_status IN ('win', 'lose')
