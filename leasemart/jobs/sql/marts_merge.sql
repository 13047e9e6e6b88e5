-- uses: lead_insight, user_performance, deciding_lookup_changes
-- uses: new_leads, new_deals, new_deal_tasks, new_deal_comments, new_user_access
WITH
    changed AS (FROM deciding_lookup_changes),
    written AS (FROM changed WHERE op <> 'delete'),
    new_areas AS (
        FROM areas ANTI JOIN changed ON table_name = 'areas' AND changed.id = areas.id
        UNION ALL SELECT id, lead_id, type, mall_id, province FROM written WHERE table_name = 'areas'
    ),
    new_links AS (
        FROM area_deals l ANTI JOIN changed c
            ON table_name = 'area_deals' AND c.area_id = l.area_id AND c.deal_id IS NOT DISTINCT FROM l.deal_id
        UNION ALL SELECT area_id, deal_id FROM written WHERE table_name = 'area_deals'
    ),
    new_malls AS (
        FROM malls ANTI JOIN changed ON table_name = 'malls' AND changed.id = malls.id
        UNION ALL
        SELECT id, code, name, type, region, district, province, area_code FROM written WHERE table_name = 'malls'
    ),
    new_groups AS (
        FROM staff_groups ANTI JOIN changed ON table_name = 'staff_groups' AND changed.id = staff_groups.id
        UNION ALL SELECT id, name, code, type FROM written WHERE table_name = 'staff_groups'
    ),
    new_users AS (
        FROM staff_users ANTI JOIN changed ON table_name = 'staff_users' AND changed.id = staff_users.id
        UNION ALL
        SELECT id, username, first_name, last_name, role, last_active_date, created_at
        FROM written WHERE table_name = 'staff_users'
    ),
    old_rows AS (
        SELECT 'lead_insight' AS mart, lead_id, deal_id, to_json(m) AS content FROM lead_insight m
        UNION ALL SELECT 'user_performance', lead_id, deal_id, to_json(m) FROM user_performance m
    ),
    new_rows AS (
        WITH
            leads AS (FROM new_leads), deals AS (FROM new_deals), deal_tasks AS (FROM new_deal_tasks),
            deal_comments AS (FROM new_deal_comments), user_access AS (FROM new_user_access),
            areas AS (FROM new_areas), area_deals AS (FROM new_links), malls AS (FROM new_malls),
            staff_groups AS (FROM new_groups), staff_users AS (FROM new_users)
        SELECT 'lead_insight' AS mart, lead_id, deal_id, to_json(m) AS content FROM ${lead_insight} m
        UNION ALL SELECT 'user_performance', lead_id, deal_id, to_json(m) FROM ${user_performance} m
    )
SELECT
    mart, lead_id, deal_id,
    count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'after') AS rows_after,
    count(*) FILTER (side = 'removed') AS rows_removed, count(*) FILTER (side = 'added') AS rows_added
FROM (
    SELECT *, 'before' AS side FROM old_rows
    UNION ALL SELECT *, 'after' FROM new_rows
    UNION ALL SELECT *, 'removed' FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL SELECT *, 'added' FROM (FROM new_rows EXCEPT ALL FROM old_rows)
)
GROUP BY mart, lead_id, deal_id
HAVING rows_removed + rows_added > 0
