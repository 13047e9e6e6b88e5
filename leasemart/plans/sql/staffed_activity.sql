-- The staff mart's rows, with the mall that each was repeated for.
-- uses: timed_activity, roster_entries
WITH placed AS (
    SELECT
        a.*, g.group_name, g.code, g.type, m.id AS mall_id, m.region, m.area_code, m.province,
        (a.deal_task_status = 'new' AND a.task_status = 'active') IS TRUE AS is_unclaimed
    FROM timed_activity a
    LEFT JOIN (SELECT DISTINCT group_id, group_name, code, type FROM roster_entries) g ON g.group_id = a.assigned_group
    LEFT JOIN malls m ON m.code IS NOT DISTINCT FROM g.code
    WHERE a.is_latest_task
),
staffed AS (
    SELECT *, user_id AS responsible FROM placed WHERE NOT is_unclaimed
    UNION ALL
    SELECT p.*, r.user_id FROM placed p LEFT JOIN roster_entries r ON r.group_id = p.assigned_group WHERE is_unclaimed
)
SELECT
    lead_id, lead_created_at, deal_id, deal_code, group_id, state, loi_status, deal_created_at, deal_updated_at,
    deal_task_id, assigned_group, task_id, task_group_id, task_due_date, deal_task_status, task_status,
    task_created_at, task_updated_at, comment_id AS deal_comment_id, responsible AS deal_comment_user_id, text,
    comment_status AS status, comment_created_at,
    time_close_deal_task, time_first_activity, time_first_contacted, time_doing_task, true AS is_recent_task_on_deal,
    group_name, code, type, region, area_code, province,
    u.last_active_date AS user_comment_last_active_date, u.first_name, u.last_name,
    u.created_at AS user_comment_created_at, u.first_name || ' ' || u.last_name AS user_comment_first_last, mall_id
FROM staffed
LEFT JOIN staff_users u ON u.id = responsible
