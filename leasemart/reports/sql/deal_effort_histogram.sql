-- uses: milestones
SELECT
    *, sum(n_deals) OVER (PARTITION BY outcome ORDER BY n_tasks)
        / sum(n_deals) OVER (PARTITION BY outcome) AS cumulative_share
FROM (SELECT coalesce(outcome, 'open') AS outcome, n_tasks, count(*) AS n_deals FROM milestones GROUP BY ALL)
