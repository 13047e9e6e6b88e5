-- uses: lead_insight
SELECT
    grouping(source, store_format, mall_region, lead_month)::INT AS rolled_up,
    source, store_format, mall_region, lead_month,
    count(DISTINCT lead_id) AS n_leads, count(DISTINCT deal_id) AS n_deals,
    count(deal_time_used) AS n_closed, avg(deal_time_used) AS avg_close
FROM (SELECT *, date_trunc('month', lead_created_at)::DATE AS lead_month FROM lead_insight)
GROUP BY CUBE (source, store_format, mall_region, lead_month)
HAVING count(*) > 0
