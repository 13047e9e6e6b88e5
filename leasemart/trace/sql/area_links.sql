SELECT DISTINCT a.id AS area_id, a.lead_id, link.deal_id FROM areas a LEFT JOIN area_deals link ON link.area_id = a.id
