-- Per channel and sender, the share of deals that were contacted within the target time.
SELECT source AS label, lead_sender AS series,
    count_if(first_contacted_time_used <= :contact_target_hours) / count(*) AS value
FROM {lead_insight}
WHERE deal_id IS NOT NULL
GROUP BY ALL
