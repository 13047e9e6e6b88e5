-- uses: lead_insight_load, user_performance_load
SELECT
    'lead_insight' AS mart, count(*) AS n_rows, count(DISTINCT lead_id) AS n_leads, count(DISTINCT deal_id) AS n_deals,
    count(DISTINCT deal_task_id) AS n_tasks,
    coalesce(sum(time_first_activity), 0)::DECIMAL(28, 6) AS first_activity_hours
FROM lead_insight_load
UNION ALL
SELECT
    'user_performance', count(*), count(DISTINCT lead_id), count(DISTINCT deal_id),
    count(DISTINCT deal_task_id), coalesce(sum(time_first_activity), 0)::DECIMAL(28, 6)
FROM user_performance_load
