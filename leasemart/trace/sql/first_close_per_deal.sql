-- uses: filter_closed
SELECT * FROM filter_closed
QUALIFY row_number() OVER (PARTITION BY lead_id, deal_id ORDER BY deal_task_id, comment_id) = 1
