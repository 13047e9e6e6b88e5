-- uses: milestones
SELECT deal_id, n_comments, contact_comment_id, close_comment_id, outcome, first_contacted_time_used, deal_time_used
FROM milestones
WHERE n_comments > 0
