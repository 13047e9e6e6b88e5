-- uses: open_tasks, roster_entries
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY group_id) AS n_members
    FROM (SELECT DISTINCT group_id, user_id FROM roster_entries WHERE user_id IS NOT NULL)
)
SELECT
    user_id, count(*) AS n_tasks, count(DISTINCT group_id) AS n_groups, sum(1 / n_members) AS fair_share,
    min(created_at) AS oldest_created_at
FROM open_tasks JOIN members USING (group_id)
WHERE status = 'new'
GROUP BY user_id
