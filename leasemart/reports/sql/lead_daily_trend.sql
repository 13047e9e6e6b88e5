WITH dated AS (SELECT source, created_at::DATE AS lead_date FROM leads WHERE created_at IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(lead_date), max(lead_date), INTERVAL 1 DAY))::DATE AS lead_date FROM dated
),
daily AS (
    SELECT s.source, c.lead_date, count(d.lead_date) AS n_leads
    FROM (SELECT DISTINCT source FROM dated) s
    JOIN calendar c ON true
    LEFT JOIN dated d ON d.source IS NOT DISTINCT FROM s.source AND d.lead_date = c.lead_date
    GROUP BY ALL
)
SELECT
    *, avg(n_leads) OVER (days ROWS 6 PRECEDING) AS avg_7_days, (sum(n_leads) OVER days)::BIGINT AS running_total,
    n_leads - lag(n_leads, 7) OVER days AS change_vs_last_week
FROM daily
WINDOW days AS (PARTITION BY source ORDER BY lead_date)
