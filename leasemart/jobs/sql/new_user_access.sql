-- uses: deciding_changes
SELECT * FROM user_access WHERE id NOT IN (SELECT id FROM deciding_changes WHERE table_name = 'user_access')
UNION ALL
SELECT id, user_id, group_id FROM deciding_changes WHERE table_name = 'user_access' AND op <> 'delete'
