-- uses: timed_activity
SELECT lead_id, deal_id, deal_task_id, comment_id, task_created_at, time_doing_task
FROM timed_activity
WHERE time_doing_task IS NOT NULL
