-- uses: user_memberships
SELECT g.id AS group_id, g.name AS group_name, g.code, g.type, m.access_id, m.user_id, m.role
FROM staff_groups g LEFT JOIN user_memberships m ON m.group_id = g.id
