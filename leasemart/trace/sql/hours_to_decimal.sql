-- uses: deal_response_times
SELECT deal_id, TRY_CAST(round(COLUMNS('time'), 6) AS DECIMAL(10, 6)) FROM deal_response_times
