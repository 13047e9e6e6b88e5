-- uses: timed_activity
SELECT
    deal_id, deal_task_id, comment_id, task_id,
    time_close_deal_task, time_first_contacted, time_first_activity, time_doing_task
FROM timed_activity
WHERE deal_task_id IS NOT NULL
