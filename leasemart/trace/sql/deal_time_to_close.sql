-- uses: milestones
SELECT lead_id, deal_id, outcome, closed_at, deal_time_used FROM milestones WHERE lead_id IN (SELECT id FROM leads)
