-- uses: lead_insight_load, user_performance_load
SELECT
    'contacted_in_time_share' AS chart, source AS label, lead_sender AS series,
    count(*) FILTER (first_contacted_time_used <= 24) / count(*) AS value
FROM lead_insight_load WHERE deal_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'monthly_closes', strftime(comment_created_at, '%Y-%m-01'), comment_status, count(*)
FROM lead_insight_load WHERE comment_status IN ('win', 'lose') GROUP BY ALL
UNION ALL
SELECT 'unclaimed_deals', u.region, l.store_format, count(DISTINCT deal_id)
FROM user_performance_load u JOIN lead_insight_load l USING (deal_id)
WHERE u.deal_task_status = 'new' AND u.task_status = 'active' GROUP BY ALL
