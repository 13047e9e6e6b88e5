SELECT
    task_id, count(*) AS n_tasks, count(DISTINCT deal_id) AS n_deals,
    count(DISTINCT deal_id) FILTER (n_in_deal > 1) AS n_repeating_deals,
    count(*) FILTER (task_status = 'transfer') AS n_transferred, count(*) FILTER (task_status = 'expired') AS n_expired,
    avg(hours) AS avg_hours, median(hours) AS median_hours
FROM (
    SELECT
        *, count(*) OVER (PARTITION BY deal_id, task_id) AS n_in_deal,
        if(task_status IN ('completed', 'transfer', 'expired'), epoch(updated_at - created_at) / 3600, NULL) AS hours
    FROM deal_tasks
    WHERE deal_id IS NOT NULL
)
GROUP BY task_id
