-- uses: milestones
SELECT
    deal_id, contact_comment_id, close_comment_id, outcome,
    time_first_activity, first_contacted_time_used, deal_time_used
FROM milestones
WHERE lead_id IN (SELECT id FROM leads)
