-- Every lead and deal with each of its areas and their malls.
SELECT
    l.id AS lead_id, d.id AS deal_id, a.id AS area_id, a.type, a.mall_id, a.province AS area_province,
    m.name AS mall_name, m.province AS mall_province, m.type AS mall_type, m.region AS mall_region,
    m.district AS mall_district, coalesce(a.province, '') || coalesce(m.province, '') AS province,
    row_number() OVER (PARTITION BY l.id, d.id ORDER BY a.id DESC) = 1 AS is_reported
FROM leads l
LEFT JOIN deals d ON d.lead_id = l.id
LEFT JOIN (SELECT DISTINCT areas.*, link.deal_id FROM areas LEFT JOIN area_deals link ON link.area_id = areas.id) a
    ON a.lead_id = l.id AND a.deal_id IS NOT DISTINCT FROM d.id
LEFT JOIN malls m ON m.id = a.mall_id
