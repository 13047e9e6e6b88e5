-- uses: activity
SELECT
    lead_id, deal_id, deal_task_id, comment_id,
    epoch(comment_created_at - deal_created_at) / 3600 AS hours_since_deal,
    epoch(comment_created_at - task_created_at) / 3600 AS hours_since_task
FROM activity
