-- uses: roster_entries
SELECT
    group_id, group_name, code, type,
    to_json(list(user_id ORDER BY user_id))::VARCHAR AS user_id,
    to_json(list(username ORDER BY user_id))::VARCHAR AS username,
    to_json(list(full_name ORDER BY user_id))::VARCHAR AS full_name,
    to_json(list(role ORDER BY user_id))::VARCHAR AS role,
    to_json(list(last_active_date ORDER BY user_id))::VARCHAR AS last_active_date
FROM roster_entries r
GROUP BY group_id, group_name, code, type
