-- uses: staffed_activity
SELECT lead_id, deal_id, deal_comment_id, mall_id, deal_comment_user_id FROM staffed_activity ORDER BY ALL
