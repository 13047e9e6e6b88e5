-- uses: task_successions
SELECT
    from_group, to_group, task_status, count(*) AS n_handoffs, count(DISTINCT deal_id) AS n_deals,
    avg(epoch(updated_at - created_at) / 3600) AS avg_held_hours
FROM task_successions
WHERE task_status IN ('transfer', 'expired')
GROUP BY ALL
