-- uses: milestones
SELECT lead_id, deal_id, contact_comment_id, first_contacted_time_used
FROM milestones
WHERE lead_id IN (SELECT id FROM leads)
