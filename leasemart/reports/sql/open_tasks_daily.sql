WITH spans AS (
    SELECT
        group_id, created_at::DATE AS opened,
        if(task_status = 'active', NULL, greatest(created_at, updated_at)::DATE) AS ended
    FROM deal_tasks
    WHERE created_at IS NOT NULL AND (task_status = 'active' OR updated_at IS NOT NULL)
),
calendar AS (
    SELECT unnest(generate_series(min(opened), max(coalesce(ended, opened)), INTERVAL 1 DAY))::DATE AS report_date
    FROM spans
)
SELECT
    group_id, report_date, count(*) FILTER (opened = report_date) AS n_opened,
    count(*) FILTER (ended = report_date) AS n_ended,
    count(*) FILTER (opened <= report_date AND (ended IS NULL OR ended > report_date)) AS n_open
FROM spans JOIN calendar ON true
GROUP BY ALL
