-- uses: user_performance, new_user_performance
SELECT
    lead_id, deal_id,
    count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'after') AS rows_after,
    count(*) FILTER (side = 'removed') AS rows_removed, count(*) FILTER (side = 'added') AS rows_added
FROM (
    SELECT lead_id, deal_id, 'before' AS side FROM user_performance
    UNION ALL SELECT lead_id, deal_id, 'after' FROM new_user_performance
    UNION ALL SELECT lead_id, deal_id, 'removed' FROM (FROM user_performance EXCEPT ALL FROM new_user_performance)
    UNION ALL SELECT lead_id, deal_id, 'added' FROM (FROM new_user_performance EXCEPT ALL FROM user_performance)
)
GROUP BY lead_id, deal_id
HAVING rows_removed + rows_added > 0
