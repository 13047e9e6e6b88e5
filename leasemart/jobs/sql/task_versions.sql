WITH entries AS (
    SELECT id AS deal_task_id, NULL AS change_id, 'extract' AS op, NULL AS changed_at, group_id, status, task_status
    FROM deal_tasks
    UNION
    SELECT deal_task_id, change_id, op, changed_at, group_id, status, task_status
    FROM source_changes WHERE table_name = 'deal_tasks' AND deal_task_id IS NOT NULL
),
ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY deal_task_id ORDER BY change_id NULLS FIRST) AS valid_to FROM entries
)
SELECT
    deal_task_id, (row_number() OVER (PARTITION BY deal_task_id ORDER BY change_id NULLS FIRST))::INT AS version_no,
    group_id, status, task_status, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended
WHERE op <> 'delete'
