-- uses: activity
SELECT DISTINCT
    lead_id, deal_id, deal_task_id, assigned_group, task_group_id, task_due_date, task_created_at, task_updated_at
FROM activity
