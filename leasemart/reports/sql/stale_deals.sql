WITH touches AS (
    SELECT id AS deal_id, created_at AS touched_at FROM deals
    UNION ALL SELECT deal_id, created_at FROM deal_tasks
    UNION ALL SELECT deal_id, updated_at FROM deal_tasks
    UNION ALL SELECT deal_id, created_at FROM deal_comments
)
SELECT
    deal_id, d.lead_id, t.group_id AS assigned_group, last_touched_at,
    (DATE '2025-01-01' - last_touched_at::DATE)::INT AS idle_days
FROM deals d
JOIN (SELECT deal_id, max(touched_at) AS last_touched_at FROM touches GROUP BY deal_id) ON deal_id = d.id
LEFT JOIN (FROM deal_tasks QUALIFY id = max(id) OVER (PARTITION BY deal_id)) t USING (deal_id)
WHERE idle_days > 30
    AND NOT EXISTS (SELECT 1 FROM deal_comments c WHERE c.deal_id = d.id AND c.status IN ('win', 'lose'))
