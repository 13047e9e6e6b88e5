-- uses: user_performance
SELECT
    region, task_status, count(DISTINCT deal_id) AS n_deals,
    count(DISTINCT deal_id) FILTER (deal_task_status = 'new' AND task_status = 'active') AS n_unclaimed,
    count(DISTINCT deal_id) FILTER (status = 'win') AS n_won,
    count(DISTINCT deal_id) FILTER (status = 'lose') AS n_lost,
    avg(time_first_activity) AS avg_first_activity, avg(time_first_contacted) AS avg_first_contact,
    avg(time_close_deal_task) AS avg_close, avg(time_doing_task) AS avg_doing
FROM (
    SELECT DISTINCT region, deal_id, deal_comment_id, deal_task_status, task_status, status, COLUMNS('^time_')
    FROM user_performance
)
GROUP BY ALL
