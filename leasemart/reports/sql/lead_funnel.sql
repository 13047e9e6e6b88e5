-- uses: milestones
SELECT
    l.source, if(l.user_id IS NULL, 'Tenant', 'Employee') AS lead_sender, count(DISTINCT l.id) AS n_leads,
    count(DISTINCT m.lead_id) AS n_with_deal,
    count(DISTINCT l.id) FILTER (contact_comment_id IS NOT NULL) AS n_contacted,
    count(DISTINCT l.id) FILTER (outcome IS NOT NULL) AS n_closed,
    count(DISTINCT l.id) FILTER (outcome = 'win') AS n_won, n_won / n_leads AS win_rate
FROM leads l
LEFT JOIN milestones m ON m.lead_id = l.id
GROUP BY l.source, lead_sender
