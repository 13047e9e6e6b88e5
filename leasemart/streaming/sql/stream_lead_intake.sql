SELECT
    date_trunc('hour', created_at) AS hour_start, source,
    count(*) AS n_leads, count(*) - count(user_id) AS n_tenant, count(user_id) AS n_employee
FROM leads
WHERE created_at IS NOT NULL
GROUP BY ALL
