-- uses: lead_deals
SELECT lead_id, deal_id, row_number() OVER (ORDER BY lead_id, deal_id) AS id FROM lead_deals
