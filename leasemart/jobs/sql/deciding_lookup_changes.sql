-- The newest change of every changed area, link, mall, group and user.
SELECT
    *,
    CASE table_name
        WHEN 'areas' THEN area_id WHEN 'area_deals' THEN area_id WHEN 'malls' THEN mall_id
        WHEN 'staff_groups' THEN group_id WHEN 'staff_users' THEN user_id
    END AS id
FROM lookup_changes
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY table_name, id, if(table_name = 'area_deals', deal_id, NULL) ORDER BY change_id DESC
) = 1
