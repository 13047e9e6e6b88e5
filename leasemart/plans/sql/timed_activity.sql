-- The activity rows with the hours from their task's creation, each on the row that earns it.
-- uses: activity
SELECT
    *,
    CASE WHEN comment_status IN ('win', 'lose') THEN to_comment END AS time_close_deal_task,
    CASE WHEN comment_id = min(comment_id) FILTER (comment_status = 'contacted') OVER task THEN to_comment
    END AS time_first_contacted,
    CASE
        WHEN seq_no > min(seq_no) OVER task THEN NULL
        WHEN comment_created_at IS NOT NULL THEN to_comment
        WHEN task_status = 'transfer' THEN to_update
    END AS time_first_activity,
    CASE
        WHEN seq_no = max(seq_no) OVER step AND task_status IN ('transfer', 'expired') THEN to_update
        WHEN comment_status IN ('win', 'lose') THEN to_comment
    END AS time_doing_task
FROM (
    SELECT
        *,
        epoch(comment_created_at - task_created_at) / 3600 AS to_comment,
        epoch(task_updated_at - task_created_at) / 3600 AS to_update
    FROM activity
)
WINDOW task AS (PARTITION BY lead_id, deal_id, deal_task_id), step AS (PARTITION BY lead_id, deal_id, task_id)
