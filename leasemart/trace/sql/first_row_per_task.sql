-- uses: activity
SELECT lead_id, deal_id, deal_task_id, comment_id, task_id, task_status, comment_status, comment_created_at
FROM activity
QUALIFY seq_no = min(seq_no) OVER (PARTITION BY lead_id, deal_id, deal_task_id)
