-- Every task that has a successor in its deal, with the groups of both.
SELECT *, group_id AS from_group, lead(group_id) OVER in_deal AS to_group
FROM deal_tasks
WHERE deal_id IS NOT NULL
WINDOW in_deal AS (PARTITION BY deal_id ORDER BY id)
QUALIFY lead(id) OVER in_deal IS NOT NULL
