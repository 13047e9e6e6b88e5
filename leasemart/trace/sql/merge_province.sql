SELECT
    a.id AS area_id, a.province AS area_province, m.province AS mall_province,
    coalesce(a.province, '') || coalesce(m.province, '') AS province
FROM areas a LEFT JOIN malls m ON m.id = a.mall_id
