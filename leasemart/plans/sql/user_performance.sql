-- uses: staffed_activity
SELECT * EXCLUDE (mall_id) FROM staffed_activity
