-- uses: open_tasks
SELECT
    group_id,
    CASE
        WHEN overdue > 30 THEN 'days_over_30' WHEN overdue > 7 THEN 'days_8_30' WHEN overdue > 0 THEN 'days_1_7'
        WHEN overdue <= 0 THEN 'not_due' ELSE 'no_due_date'
    END AS band,
    count(*) AS n_tasks, count(*) FILTER (status = 'new') AS n_unclaimed, max(overdue)::INT AS max_days_overdue
FROM (SELECT *, DATE '2025-01-01' - due_date AS overdue FROM open_tasks)
GROUP BY ALL
