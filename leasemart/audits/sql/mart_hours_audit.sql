-- uses: lead_insight, user_performance
WITH metrics(mart, metric) AS (
    SELECT 'lead_insight', unnest(['deal_time_used', 'first_contacted_time_used', 'time_first_activity'])
    UNION ALL
    SELECT
        'user_performance',
        unnest(['time_close_deal_task', 'time_first_activity', 'time_first_contacted', 'time_doing_task'])
),
measured AS (
    SELECT 'lead_insight' AS mart, metric, hours
    FROM lead_insight UNPIVOT (hours FOR metric IN (deal_time_used, first_contacted_time_used, time_first_activity))
    UNION ALL
    SELECT 'user_performance', metric, hours
    FROM user_performance UNPIVOT (
        hours FOR metric IN (time_close_deal_task, time_first_activity, time_first_contacted, time_doing_task)
    )
)
SELECT
    mart, metric, count(hours) AS n_values, count(*) FILTER (hours < 0) AS n_negative,
    count(*) FILTER (abs(round(hours, 6)) >= 10000) AS n_too_large, min(hours) AS min_hours, max(hours) AS max_hours
FROM metrics LEFT JOIN measured USING (mart, metric)
GROUP BY ALL
