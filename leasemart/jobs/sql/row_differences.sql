-- Every row of the five logged tables before and after the changes, as JSON, and what happened to it.
-- uses: new_leads, new_deals, new_deal_tasks, new_deal_comments, new_user_access
WITH old_rows AS (
    SELECT 'leads' AS table_name, id, to_json(t) AS old_row FROM leads t
    UNION ALL SELECT 'deals', id, to_json(t) FROM deals t
    UNION ALL SELECT 'deal_tasks', id, to_json(t) FROM deal_tasks t
    UNION ALL SELECT 'deal_comments', id, to_json(t) FROM deal_comments t
    UNION ALL SELECT 'user_access', id, to_json(t) FROM user_access t
),
new_rows AS (
    SELECT 'leads' AS table_name, id, to_json(t) AS new_row FROM new_leads t
    UNION ALL SELECT 'deals', id, to_json(t) FROM new_deals t
    UNION ALL SELECT 'deal_tasks', id, to_json(t) FROM new_deal_tasks t
    UNION ALL SELECT 'deal_comments', id, to_json(t) FROM new_deal_comments t
    UNION ALL SELECT 'user_access', id, to_json(t) FROM new_user_access t
)
SELECT
    *,
    CASE WHEN old_row IS NULL THEN 'insert' WHEN new_row IS NULL THEN 'delete' WHEN old_row <> new_row THEN 'update' END
        AS action
FROM old_rows FULL JOIN new_rows USING (table_name, id)
