SELECT
    l.id AS lead_id, d.id AS deal_id, l.user_id AS lead_user_id, d.user_id AS deal_user_id,
    l.created_at AS lead_created_at, d.created_at AS deal_created_at,
    l.updated_at AS lead_updated_at, d.updated_at AS deal_updated_at
FROM leads l LEFT JOIN deals d ON d.lead_id = l.id
