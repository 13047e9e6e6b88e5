-- uses: row_differences
SELECT
    table_name, count(old_row) AS rows_before, count(new_row) AS rows_after,
    count(*) FILTER (action = 'insert') AS n_inserted,
    count(*) FILTER (action = 'update') AS n_updated,
    count(*) FILTER (action = 'delete') AS n_deleted
FROM unnest(['leads', 'deals', 'deal_tasks', 'deal_comments', 'user_access']) AS merged(table_name)
LEFT JOIN row_differences USING (table_name)
GROUP BY table_name
