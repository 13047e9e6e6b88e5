-- uses: locations
SELECT lead_id, deal_id, area_id, type, mall_id, area_province FROM locations WHERE is_reported
