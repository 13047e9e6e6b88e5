-- uses: lead_insight
SELECT
    mall_region, source, lead_sender, count(DISTINCT lead_id) AS n_leads, count(DISTINCT deal_id) AS n_deals,
    avg(time_first_activity) AS avg_first_activity, avg(first_contacted_time_used) AS avg_first_contact,
    avg(deal_time_used) AS avg_close
FROM lead_insight
WHERE year(lead_created_at) = 2024 AND store_format IN ('Hypermarket', 'Supermarket')
GROUP BY ALL
