-- uses: activity
SELECT DISTINCT lead_id, deal_id, lead_created_at, deal_code, group_id, state, loi_status, deal_created_at,
    deal_updated_at
FROM activity
