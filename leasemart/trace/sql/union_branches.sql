-- uses: activity, fan_out_members
SELECT lead_id, deal_id, deal_task_id, comment_id, false AS is_unclaimed, user_id
FROM activity
WHERE is_latest_task AND (deal_task_status = 'new' AND task_status = 'active') IS NOT TRUE
UNION ALL
SELECT lead_id, deal_id, deal_task_id, comment_id, true, user_id FROM fan_out_members
