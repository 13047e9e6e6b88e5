-- uses: activity
SELECT DISTINCT lead_id, deal_id, deal_task_id, task_id, deal_task_status, task_status FROM activity
