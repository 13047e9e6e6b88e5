WITH links(table_name, column_name, parent_table, pointers) AS (
    SELECT 'deals', 'lead_id', 'leads', list(lead_id) FROM deals
    UNION ALL SELECT 'areas', 'lead_id', 'leads', list(lead_id) FROM areas
    UNION ALL SELECT 'area_deals', 'deal_id', 'deals', list(deal_id) FROM area_deals
    UNION ALL SELECT 'deal_tasks', 'deal_id', 'deals', list(deal_id) FROM deal_tasks
    UNION ALL SELECT 'deal_comments', 'deal_id', 'deals', list(deal_id) FROM deal_comments
    UNION ALL SELECT 'area_deals', 'area_id', 'areas', list(area_id) FROM area_deals
    UNION ALL SELECT 'areas', 'mall_id', 'malls', list(mall_id) FROM areas
    UNION ALL SELECT 'deal_comments', 'deal_task_id', 'deal_tasks', list(deal_task_id) FROM deal_comments
    UNION ALL SELECT 'deals', 'group_id', 'staff_groups', list(group_id) FROM deals
    UNION ALL SELECT 'deal_tasks', 'group_id', 'staff_groups', list(group_id) FROM deal_tasks
    UNION ALL SELECT 'user_access', 'group_id', 'staff_groups', list(group_id) FROM user_access
    UNION ALL SELECT 'leads', 'user_id', 'staff_users', list(user_id) FROM leads
    UNION ALL SELECT 'deals', 'user_id', 'staff_users', list(user_id) FROM deals
    UNION ALL SELECT 'deal_comments', 'user_id', 'staff_users', list(user_id) FROM deal_comments
    UNION ALL SELECT 'user_access', 'user_id', 'staff_users', list(user_id) FROM user_access
),
targets(parent, id) AS (
    SELECT 'leads', id FROM leads UNION ALL SELECT 'deals', id FROM deals UNION ALL SELECT 'areas', id FROM areas
    UNION ALL SELECT 'malls', id FROM malls UNION ALL SELECT 'deal_tasks', id FROM deal_tasks
    UNION ALL SELECT 'staff_groups', id FROM staff_groups UNION ALL SELECT 'staff_users', id FROM staff_users
),
pointing AS (SELECT table_name, column_name, true AS is_row, unnest(pointers) AS pointer FROM links)
SELECT
    table_name, column_name, parent_table, count(is_row) AS n_rows, count(is_row) - count(pointer) AS n_nulls,
    count(pointer) FILTER (id IS NULL) AS n_orphans, count(DISTINCT pointer) FILTER (id IS NULL) AS n_missing_ids
FROM (SELECT * EXCLUDE (pointers) FROM links)
LEFT JOIN pointing USING (table_name, column_name)
LEFT JOIN targets ON parent = parent_table AND id = pointer
GROUP BY ALL
