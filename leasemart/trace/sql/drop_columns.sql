SELECT
    id AS deal_id, lead_id, code AS deal_code, group_id, state, loi_status,
    created_at AS deal_created_at, updated_at AS deal_updated_at
FROM deals
