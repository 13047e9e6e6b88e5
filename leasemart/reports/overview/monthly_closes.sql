-- Per month, the deals whose latest comment closes them.
SELECT trunc(CAST(comment_created_at AS DATE), 'month') AS label, comment_status AS series, count(*) AS value
FROM {lead_insight}
WHERE array_contains(:closing_statuses, comment_status)
GROUP BY ALL
