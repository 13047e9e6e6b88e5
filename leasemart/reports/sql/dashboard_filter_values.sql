-- uses: lead_insight
SELECT dimension, value, count(*) AS n_rows, count(DISTINCT lead_id) AS n_leads
FROM lead_insight UNPIVOT INCLUDE NULLS (
    value FOR dimension IN (
        lead_sender, category, store_format, source, brand_type, rent_type, size_range,
        mall_name, mall_region, province, task_status, comment_status
    )
)
GROUP BY ALL
