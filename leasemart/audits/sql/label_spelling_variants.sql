WITH labels(column_name, value) AS (
    SELECT 'leads.category', category FROM leads
    UNION ALL SELECT 'leads.store_format', store_format FROM leads
    UNION ALL SELECT 'leads.source', source FROM leads
    UNION ALL SELECT 'deal_tasks.task_status', task_status FROM deal_tasks
    UNION ALL SELECT 'deal_comments.status', status FROM deal_comments
)
SELECT *, first_value(value) OVER (PARTITION BY column_name, plain ORDER BY n_rows DESC, value) AS usual_value
FROM (
    SELECT column_name, value, lower(trim(nfc_normalize(value), ' ')) AS plain, count(*) AS n_rows
    FROM labels WHERE value IS NOT NULL GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY column_name, plain) > 1
