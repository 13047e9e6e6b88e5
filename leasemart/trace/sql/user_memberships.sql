SELECT u.id AS user_id, u.role, a.id AS access_id, a.group_id
FROM staff_users u LEFT JOIN user_access a ON a.user_id = u.id
