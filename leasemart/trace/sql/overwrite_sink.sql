-- uses: deal_response_times
SELECT * FROM deal_response_times
