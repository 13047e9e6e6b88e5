-- uses: activity, roster_entries
SELECT DISTINCT lead_id, deal_id, deal_task_id, assigned_group, group_name, code, type, n_members
FROM activity
LEFT JOIN (SELECT group_id, group_name, code, type, count(user_id) AS n_members FROM roster_entries GROUP BY ALL) r
    ON r.group_id = assigned_group
