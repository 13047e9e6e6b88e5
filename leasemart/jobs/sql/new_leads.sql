-- uses: deciding_changes
SELECT * FROM leads WHERE id NOT IN (SELECT id FROM deciding_changes WHERE table_name = 'leads')
UNION ALL
SELECT id, user_id, category, store_format, source, brand_type, rent_type, size_range, created_at, updated_at
FROM deciding_changes WHERE table_name = 'leads' AND op <> 'delete'
