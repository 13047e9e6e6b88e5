-- uses: milestones
SELECT lead_id, deal_id, deal_created_at, time_first_activity FROM milestones WHERE lead_id IN (SELECT id FROM leads)
