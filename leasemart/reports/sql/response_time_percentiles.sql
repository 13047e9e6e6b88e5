-- uses: milestones
SELECT
    source, metric, count(*) AS n_values,
    quantile_cont(hours, 0.5) AS p50, quantile_cont(hours, 0.9) AS p90, quantile_cont(hours, 0.99) AS p99
FROM (
    SELECT lead_id, 'first_contact' AS metric, first_contacted_time_used AS hours FROM milestones
    UNION ALL SELECT lead_id, 'close', deal_time_used FROM milestones
)
JOIN leads ON leads.id = lead_id
WHERE hours IS NOT NULL
GROUP BY ALL
