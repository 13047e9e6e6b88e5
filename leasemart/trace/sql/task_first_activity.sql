-- uses: timed_activity
SELECT lead_id, deal_id, deal_task_id, comment_id, task_created_at, time_first_activity
FROM timed_activity
WHERE time_first_activity IS NOT NULL
