-- Every deal, with or without a lead, and the first activity, contact and close of its history.
WITH history AS (
    SELECT
        d.id AS deal_id, t.id AS deal_task_id, t.task_status, t.updated_at AS task_updated_at,
        c.id AS comment_id, c.status, c.created_at,
        row_number() OVER (PARTITION BY d.id ORDER BY t.id, c.id) AS seq_no
    FROM deals d
    LEFT JOIN deal_tasks t ON t.deal_id = d.id
    LEFT JOIN deal_comments c ON c.deal_id = d.id AND c.deal_task_id IS NOT DISTINCT FROM t.id
),
totals AS (
    SELECT
        deal_id, count(DISTINCT deal_task_id) AS n_tasks, count(comment_id) AS n_comments,
        count(*) FILTER (status IN ('win', 'lose')) AS n_closing,
        min(seq_no) FILTER (status = 'contacted') AS contact_no,
        min(seq_no) FILTER (status IN ('win', 'lose')) AS close_no,
        max(seq_no) FILTER (status IN ('win', 'lose')) AS last_close_no,
        max(seq_no) AS last_no
    FROM history
    GROUP BY deal_id
)
SELECT
    d.id AS deal_id, d.lead_id, d.group_id, d.created_at AS deal_created_at, n.n_tasks, n.n_comments, n.n_closing,
    contact.comment_id AS contact_comment_id, closing.comment_id AS close_comment_id,
    closing.status AS outcome, closing.created_at AS closed_at,
    last_closing.status AS last_outcome, shown.status AS shown_status,
    epoch(
        coalesce(opening.created_at, CASE WHEN opening.task_status = 'transfer' THEN opening.task_updated_at END)
        - d.created_at
    ) / 3600 AS time_first_activity,
    epoch(contact.created_at - d.created_at) / 3600 AS first_contacted_time_used,
    epoch(closing.created_at - d.created_at) / 3600 AS deal_time_used
FROM deals d
JOIN totals n ON n.deal_id = d.id
JOIN history opening ON opening.deal_id = d.id AND opening.seq_no = 1
JOIN history shown ON shown.deal_id = d.id AND shown.seq_no = n.last_no
LEFT JOIN history contact ON contact.deal_id = d.id AND contact.seq_no = n.contact_no
LEFT JOIN history closing ON closing.deal_id = d.id AND closing.seq_no = n.close_no
LEFT JOIN history last_closing ON last_closing.deal_id = d.id AND last_closing.seq_no = n.last_close_no
