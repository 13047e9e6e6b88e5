-- uses: lead_insight
SELECT lead_id, deal_id, deal_task_id, comment_id, comment_status, deal_time_used FROM lead_insight
