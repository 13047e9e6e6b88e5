-- uses: activity
SELECT lead_id, deal_id, deal_task_id, comment_id, user_id, comment_status FROM activity WHERE is_latest_task
