WITH week AS (
    SELECT day_of_week, unnest(range(24))::INT AS hour_of_day
    FROM unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS days(day_of_week)
)
SELECT
    day_of_week, hour_of_day, count(l.id) - count(l.user_id) AS n_tenant, count(l.user_id) AS n_employee,
    avg(epoch(d.created_at - l.created_at) / 3600) AS avg_hours_to_deal
FROM week
LEFT JOIN leads l ON dayname(l.created_at) = day_of_week AND hour(l.created_at) = hour_of_day
LEFT JOIN (FROM deals QUALIFY id = min(id) OVER (PARTITION BY lead_id)) d ON d.lead_id = l.id
GROUP BY ALL
