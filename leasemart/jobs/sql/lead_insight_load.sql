-- uses: lead_insight
WITH rounded AS (
    SELECT * REPLACE (
        TRY_CAST(round(deal_time_used, 6) AS DECIMAL(10, 6)) AS deal_time_used,
        TRY_CAST(round(first_contacted_time_used, 6) AS DECIMAL(10, 6)) AS first_contacted_time_used,
        TRY_CAST(round(time_first_activity, 6) AS DECIMAL(10, 6)) AS time_first_activity
    )
    FROM lead_insight
)
SELECT
    row_number() OVER (ORDER BY lead_id, deal_id) AS id, lead_id, deal_id, state, lead_sender,
    nullif(nullif(COLUMNS('^(category|store_format|source|brand_type|rent_type|size_range)$'), 'NaN'), 'NaT'),
    lead_created_at, deal_created_at, nullif(nullif(type, 'NaN'), 'NaT') AS type, mall_id,
    nullif(nullif(COLUMNS('^(area_province|mall_(name|province|type|region|district)|province)$'), 'NaN'), 'NaT'),
    lead_created_day_of_week, NULL::VARCHAR AS bin_size_range, deal_task_id, task_id,
    nullif(nullif(COLUMNS('^(status|task_status)$'), 'NaN'), 'NaT'),
    deal_task_due_date::VARCHAR AS deal_task_due_date, deal_task_updated_at, NULL::BOOLEAN AS is_expired,
    comment_id, user_id, nullif(nullif(COLUMNS('^(text|comment_status|loi_reference)$'), 'NaN'), 'NaT'),
    comment_created_at, NULL::VARCHAR AS deal_status_label,
    deal_time_used, first_contacted_time_used, NULL::DECIMAL(10, 6) AS contacted_time_used, time_first_activity
FROM rounded
