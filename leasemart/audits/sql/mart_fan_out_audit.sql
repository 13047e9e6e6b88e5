-- uses: user_performance
SELECT
    assigned_group, count(*) AS n_rows, count(DISTINCT (lead_id, deal_id, deal_comment_id)) AS n_activities,
    count(DISTINCT whole_row) AS n_distinct_rows, n_rows / n_activities AS inflation
FROM user_performance AS whole_row
GROUP BY assigned_group
