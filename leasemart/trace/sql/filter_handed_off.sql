-- uses: activity
SELECT lead_id, deal_id, deal_task_id, comment_id, task_status, task_updated_at
FROM activity
WHERE task_status IN ('transfer', 'expired')
