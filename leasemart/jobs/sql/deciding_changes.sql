-- The newest change of every changed row.
SELECT
    *,
    CASE table_name
        WHEN 'leads' THEN lead_id WHEN 'deals' THEN deal_id WHEN 'deal_tasks' THEN deal_task_id
        WHEN 'deal_comments' THEN comment_id WHEN 'user_access' THEN access_id
    END AS id
FROM source_changes
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY change_id DESC) = 1
