-- uses: user_performance
WITH counted_once AS (
    SELECT DISTINCT
        level, if(level >= 1, region, NULL) AS region, if(level >= 2, area_code, NULL) AS area_code,
        if(level >= 3, group_name, NULL) AS group_name,
        deal_id, deal_comment_id, deal_task_status, task_status, time_first_activity, time_doing_task
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM user_performance)
    WHERE deal_id IS NOT NULL
)
SELECT
    level, region, area_code, group_name, count(DISTINCT deal_id) AS n_deals,
    count(DISTINCT deal_id) FILTER (deal_task_status = 'new' AND task_status = 'active') AS n_unclaimed,
    avg(time_first_activity) AS avg_first_activity, avg(time_doing_task) AS avg_doing
FROM counted_once
GROUP BY ALL
