-- uses: staffed_activity
SELECT
    row_number() OVER (ORDER BY lead_id, deal_id, deal_comment_id, mall_id, deal_comment_user_id) AS id,
    lead_id, lead_created_at, deal_id, nullif(nullif(deal_code, 'NaN'), 'NaT') AS deal_code, group_id, state,
    nullif(nullif(loi_status, 'NaN'), 'NaT') AS loi_status, deal_created_at, deal_updated_at,
    deal_task_id, assigned_group, task_id, task_group_id, task_due_date,
    nullif(nullif(COLUMNS('task_status$'), 'NaN'), 'NaT'), task_created_at, task_updated_at,
    deal_comment_id, deal_comment_user_id, nullif(nullif(COLUMNS('^(text|status)$'), 'NaN'), 'NaT'), comment_created_at,
    TRY_CAST(round(COLUMNS('^time_'), 6) AS DECIMAL(10, 6)), is_recent_task_on_deal,
    nullif(nullif(COLUMNS('^(group_name|code|type|region|area_code|province)$'), 'NaN'), 'NaT'),
    user_comment_last_active_date, nullif(nullif(COLUMNS('^(first|last)_name$'), 'NaN'), 'NaT'),
    user_comment_created_at, user_comment_first_last
FROM staffed_activity
