-- Each existing deal's latest task, if it is active.
SELECT * FROM deal_tasks
WHERE deal_id IN (SELECT id FROM deals)
QUALIFY id = max(id) OVER (PARTITION BY deal_id) AND task_status = 'active'
