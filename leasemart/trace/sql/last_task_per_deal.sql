-- uses: activity
SELECT lead_id, deal_id, deal_task_id FROM activity WHERE is_current
