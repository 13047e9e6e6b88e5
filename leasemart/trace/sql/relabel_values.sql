-- uses: lead_insight
SELECT DISTINCT lead_id, category, store_format, source, brand_type, rent_type, size_range FROM lead_insight
