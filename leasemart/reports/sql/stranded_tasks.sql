-- uses: open_tasks, roster_entries
SELECT
    t.id AS deal_task_id, t.deal_id, t.group_id,
    CASE
        WHEN t.group_id IS NULL THEN 'no_group' WHEN count(user_id) = 0 THEN 'no_members' ELSE 'all_idle'
    END AS reason,
    count(DISTINCT user_id) AS n_members, max(r.last_active_date) AS last_active_date
FROM open_tasks t LEFT JOIN roster_entries r ON r.group_id = t.group_id
WHERE t.status = 'new'
GROUP BY t.id, t.deal_id, t.group_id
HAVING count(*) FILTER (r.last_active_date >= DATE '2024-12-25') = 0
