-- uses: activity
SELECT DISTINCT deal_task_id FROM activity WHERE is_current
