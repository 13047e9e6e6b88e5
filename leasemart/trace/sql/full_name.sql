SELECT c.id AS comment_id, c.user_id, first_name, last_name, first_name || ' ' || last_name AS user_comment_first_last
FROM deal_comments c LEFT JOIN staff_users u ON u.id = c.user_id
