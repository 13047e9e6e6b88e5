-- uses: milestones
WITH cohort_leads AS (
    SELECT
        date_trunc('month', created_at)::DATE AS cohort_month, unnest(range(13))::INT AS months_after,
        (SELECT min(closed_at) FROM milestones WHERE lead_id = leads.id AND outcome = 'win') AS won_at
    FROM leads
    WHERE created_at IS NOT NULL
)
SELECT
    cohort_month, months_after, count(*) AS n_leads,
    count(*) FILTER (won_at < cohort_month + to_months(months_after + 1)) AS n_won, n_won / n_leads AS won_share
FROM cohort_leads
GROUP BY cohort_month, months_after
