-- Per region of the assigned team and store format, the deals whose current task nobody has picked up.
SELECT waiting.region AS label, deals.store_format AS series, count(*) AS value
FROM (
    SELECT DISTINCT region, deal_id FROM {user_performance} WHERE deal_task_status = 'new' AND task_status = 'active'
) AS waiting
JOIN {lead_insight} AS deals USING (deal_id)
GROUP BY ALL
