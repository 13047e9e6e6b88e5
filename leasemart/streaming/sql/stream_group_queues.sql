-- uses: new_deal_tasks
SELECT
    group_id, count(*) FILTER (status = 'new') AS n_unclaimed,
    count(*) FILTER (status IS DISTINCT FROM 'new') AS n_claimed,
    min(created_at) FILTER (status = 'new') AS oldest_unclaimed_at
FROM new_deal_tasks
WHERE task_status = 'active' AND id IN (SELECT max(id) FROM new_deal_tasks WHERE deal_id IS NOT NULL GROUP BY deal_id)
GROUP BY group_id
