SELECT * FROM (
    SELECT
        c.id AS comment_id, c.deal_id, c.deal_task_id, c.status,
        CASE
            WHEN d.id IS NULL THEN 'no_deal'
            WHEN l.id IS NULL THEN 'no_lead'
            WHEN c.deal_task_id IS NULL AND d.id IN (SELECT deal_id FROM deal_tasks) THEN 'taskless'
            WHEN c.deal_task_id IS NOT NULL AND t.id IS NULL THEN 'unknown_task'
            WHEN t.id IS NOT NULL AND t.deal_id IS DISTINCT FROM c.deal_id THEN 'foreign_task'
        END AS reason
    FROM deal_comments c
    LEFT JOIN deals d ON d.id = c.deal_id
    LEFT JOIN leads l ON l.id = d.lead_id
    LEFT JOIN deal_tasks t ON t.id = c.deal_task_id
)
WHERE reason IS NOT NULL
