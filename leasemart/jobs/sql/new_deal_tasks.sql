-- uses: deciding_changes
SELECT * FROM deal_tasks WHERE id NOT IN (SELECT id FROM deciding_changes WHERE table_name = 'deal_tasks')
UNION ALL
SELECT id, deal_id, group_id, task_id, task_group_id, due_date, status, task_status, created_at, updated_at
FROM deciding_changes WHERE table_name = 'deal_tasks' AND op <> 'delete'
