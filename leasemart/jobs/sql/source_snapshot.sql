WITH counts AS (
    SELECT 'leads' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM leads
    UNION ALL BY NAME SELECT 'deals' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM deals
    UNION ALL BY NAME SELECT 'areas' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM areas
    UNION ALL BY NAME SELECT 'area_deals' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM area_deals
    UNION ALL BY NAME SELECT 'deal_tasks' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM deal_tasks
    UNION ALL BY NAME SELECT 'deal_comments' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM deal_comments
    UNION ALL BY NAME SELECT 'malls' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM malls
    UNION ALL BY NAME SELECT 'staff_groups' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM staff_groups
    UNION ALL BY NAME SELECT 'staff_users' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM staff_users
    UNION ALL BY NAME SELECT 'user_access' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM user_access
)
SELECT table_name, column_name, n_rows, n_rows - n_values AS n_nulls
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_values)
