-- uses: lead_insight
SELECT lead_id, deal_id, deal_task_id, comment_id, first_contacted_time_used FROM lead_insight
