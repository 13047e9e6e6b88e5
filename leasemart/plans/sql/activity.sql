-- Every lead with its deals, their tasks and their comments, numbered per deal by task id and comment id.
SELECT
    l.id AS lead_id, l.created_at AS lead_created_at,
    d.id AS deal_id, d.code AS deal_code, d.group_id, d.state, d.loi_status,
    d.created_at AS deal_created_at, d.updated_at AS deal_updated_at,
    t.id AS deal_task_id, t.group_id AS assigned_group, t.task_id, t.task_group_id, t.due_date AS task_due_date,
    t.status AS deal_task_status, t.task_status, t.created_at AS task_created_at, t.updated_at AS task_updated_at,
    c.id AS comment_id, c.user_id, c.text, c.status AS comment_status, c.loi_reference,
    c.created_at AS comment_created_at,
    row_number() OVER (PARTITION BY l.id, d.id ORDER BY t.id, c.id) AS seq_no,
    row_number() OVER (PARTITION BY l.id, d.id ORDER BY t.id DESC, c.id DESC) = 1 AS is_current,
    t.id IS NOT DISTINCT FROM max(t.id) OVER (PARTITION BY l.id, d.id) AS is_latest_task
FROM leads l
LEFT JOIN deals d ON d.lead_id = l.id
LEFT JOIN deal_tasks t ON t.deal_id = d.id
LEFT JOIN deal_comments c ON c.deal_id = d.id AND c.deal_task_id IS NOT DISTINCT FROM t.id
