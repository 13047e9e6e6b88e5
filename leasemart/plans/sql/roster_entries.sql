-- Every complete group with its memberships, without the senior managers of mall teams.
SELECT
    g.id AS group_id, g.name AS group_name, g.code, g.type,
    u.id AS user_id, u.username, u.first_name || ' ' || u.last_name AS full_name, u.role, u.last_active_date
FROM staff_groups g
LEFT JOIN (user_access a JOIN staff_users u ON u.id = a.user_id) ON a.group_id = g.id
WHERE g.name IS NOT NULL AND g.code IS NOT NULL AND g.type IS NOT NULL
    AND (g.type = 'mall' AND u.role IN ('hq_manager', 'area_manager', 'region_manager')) IS NOT TRUE
