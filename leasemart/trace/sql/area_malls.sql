SELECT
    a.id AS area_id, a.mall_id, m.name AS mall_name, m.type AS mall_type, m.region AS mall_region,
    m.district AS mall_district, m.province AS mall_province
FROM areas a LEFT JOIN malls m ON m.id = a.mall_id
