SELECT
    id, deal_id, deal_task_id, user_id,
    nullif(nullif(COLUMNS('^(text|status|loi_reference)$'), 'NaN'), 'NaT'), created_at
FROM deal_comments
