-- uses: activity
SELECT lead_id, deal_id, task_id FROM activity WHERE is_current
