-- uses: activity, roster_entries
SELECT lead_id, deal_id, deal_task_id, comment_id, assigned_group, r.user_id
FROM activity LEFT JOIN roster_entries r ON r.group_id = assigned_group
WHERE is_latest_task AND deal_task_status = 'new' AND task_status = 'active'
