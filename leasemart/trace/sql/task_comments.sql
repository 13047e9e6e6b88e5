-- uses: activity
SELECT lead_id, deal_id, deal_task_id, comment_id, text, comment_status, loi_reference FROM activity
