-- uses: activity
SELECT lead_id, deal_id, deal_task_id, comment_id, user_id, comment_created_at
FROM activity
WHERE comment_status = 'contacted'
QUALIFY seq_no = min(seq_no) OVER (PARTITION BY lead_id, deal_id)
