-- uses: deciding_changes
SELECT * FROM deal_comments WHERE id NOT IN (SELECT id FROM deciding_changes WHERE table_name = 'deal_comments')
UNION ALL
SELECT id, deal_id, deal_task_id, user_id, text, status, loi_reference, created_at
FROM deciding_changes WHERE table_name = 'deal_comments' AND op <> 'delete'
