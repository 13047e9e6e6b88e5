-- uses: lead_insight
SELECT lead_id, deal_id, deal_task_id, comment_id, time_first_activity FROM lead_insight
