-- uses: activity
WITH tasks AS (SELECT DISTINCT lead_id, deal_id, deal_task_id, task_id, is_latest_task FROM activity)
SELECT
    *,
    EXISTS (SELECT 1 FROM tasks other WHERE other.is_latest_task AND other.task_id IS NOT DISTINCT FROM t.task_id)
        AS is_recent_task_on_deal
FROM tasks t
