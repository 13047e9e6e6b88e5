-- uses: activity
SELECT
    lead_id, deal_id, deal_task_id, comment_id,
    (deal_task_status = 'new' AND task_status = 'active') IS TRUE AS is_unclaimed
FROM activity
WHERE is_latest_task
