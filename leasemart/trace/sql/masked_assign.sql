-- uses: activity
SELECT
    lead_id, deal_id, deal_task_id, comment_id,
    coalesce(comment_created_at, if(task_status = 'transfer', task_updated_at, NULL)) AS acted_at
FROM activity
