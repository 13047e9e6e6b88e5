-- uses: deciding_changes
SELECT * FROM deals WHERE id NOT IN (SELECT id FROM deciding_changes WHERE table_name = 'deals')
UNION ALL
SELECT id, lead_id, user_id, code, group_id, state, loi_status, loi_reference, state_flows, created_at, updated_at
FROM deciding_changes WHERE table_name = 'deals' AND op <> 'delete'
