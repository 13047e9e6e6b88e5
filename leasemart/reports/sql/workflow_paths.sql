-- uses: milestones
WITH steps AS (
    FROM deal_tasks WHERE task_id IS NOT NULL
    QUALIFY task_id IS DISTINCT FROM lag(task_id) OVER (PARTITION BY deal_id ORDER BY id)
),
routes AS (
    SELECT coalesce(string_agg(task_id, '>' ORDER BY id), '') AS path, count(id)::INT AS n_steps, outcome
    FROM milestones LEFT JOIN steps USING (deal_id)
    GROUP BY deal_id, outcome
)
SELECT path, n_steps, count(*) AS n_deals, count(*) FILTER (outcome = 'win') AS n_won,
    count(*) FILTER (outcome = 'lose') AS n_lost
FROM routes
GROUP BY ALL
