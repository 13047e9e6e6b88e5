-- uses: lead_insight_load
SELECT * REPLACE (NULL::BIGINT AS id) FROM lead_insight_load
