-- uses: activity, locations, milestones
WITH shown AS (
    SELECT
        a.* EXCLUDE (deal_task_status), a.deal_task_status AS status, p.* EXCLUDE (lead_id, deal_id),
        CASE WHEN l.user_id IS NULL THEN 'tenant' ELSE 'employee' END AS lead_sender,
        l.category, l.store_format, l.source, l.brand_type, l.rent_type, l.size_range,
        m.deal_time_used, m.first_contacted_time_used, m.time_first_activity,
        MAP {
            'hypermarket': 'Hypermarket', 'all': 'All', 'mini_supermarket': 'Mini_Supermarket',
            'supermarket': 'Supermarket', 'cpfm': 'CPFM', 'employee': 'Employee', 'tenant': 'Tenant'
        } AS spelling
    FROM activity a
    JOIN leads l ON l.id = a.lead_id
    JOIN locations p ON p.lead_id = a.lead_id AND p.deal_id IS NOT DISTINCT FROM a.deal_id AND p.is_reported
    LEFT JOIN milestones m ON m.deal_id = a.deal_id
    WHERE a.is_current
)
SELECT
    lead_id, deal_id, state,
    spelling[lead_sender] AS lead_sender,
    coalesce(spelling[category], category) AS category,
    coalesce(spelling[store_format], store_format) AS store_format,
    coalesce(spelling[source], source) AS source,
    coalesce(spelling[brand_type], brand_type) AS brand_type,
    coalesce(spelling[rent_type], rent_type) AS rent_type,
    coalesce(spelling[size_range], size_range) AS size_range,
    lead_created_at, deal_created_at,
    coalesce(spelling[type], type) AS type,
    mall_id,
    coalesce(spelling[area_province], area_province) AS area_province,
    coalesce(spelling[mall_name], mall_name) AS mall_name,
    coalesce(spelling[mall_province], mall_province) AS mall_province,
    coalesce(spelling[mall_type], mall_type) AS mall_type,
    coalesce(spelling[mall_region], mall_region) AS mall_region,
    coalesce(spelling[mall_district], mall_district) AS mall_district,
    coalesce(spelling[province], province) AS province,
    dayname(lead_created_at) AS lead_created_day_of_week,
    deal_task_id, task_id,
    coalesce(spelling[status], status) AS status,
    coalesce(spelling[task_status], task_status) AS task_status,
    task_due_date AS deal_task_due_date, task_updated_at AS deal_task_updated_at,
    comment_id, user_id, text, comment_status, loi_reference, comment_created_at,
    deal_time_used, first_contacted_time_used, time_first_activity
FROM shown
