WITH requests AS (
    SELECT
        coalesce(m.province, a.province) AS province, l.category, l.id AS lead_id,
        EXISTS (SELECT 1 FROM deals WHERE deals.lead_id = l.id) AS is_served
    FROM areas a JOIN leads l ON l.id = a.lead_id LEFT JOIN malls m ON m.id = a.mall_id
)
SELECT
    province, category, count(*) AS n_areas, count(DISTINCT lead_id) AS n_leads,
    count(DISTINCT lead_id) FILTER (NOT is_served) AS n_unserved_leads,
    count(*) / sum(count(*)) OVER (PARTITION BY province) AS province_share
FROM requests
GROUP BY province, category
