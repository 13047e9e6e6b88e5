SELECT
    id AS lead_id, min(id) OVER form AS kept_id, source, count(*) OVER form AS n_copies,
    (SELECT count(*) FROM deals WHERE deals.lead_id = leads.id) AS n_deals
FROM leads
WINDOW form AS (PARTITION BY user_id, category, store_format, source, brand_type, rent_type, size_range, created_at)
QUALIFY id > kept_id
