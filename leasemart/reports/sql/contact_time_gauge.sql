-- uses: milestones
SELECT
    group_id, date_trunc('month', deal_created_at)::DATE AS deal_month, count(*) AS n_deals,
    count(*) FILTER (first_contacted_time_used <= 24) AS n_on_time,
    count(*) FILTER (first_contacted_time_used > 24) AS n_late,
    count(*) FILTER (first_contacted_time_used IS NULL) AS n_unknown, n_on_time / n_deals AS on_time_share
FROM milestones
WHERE deal_created_at IS NOT NULL
GROUP BY group_id, deal_month
