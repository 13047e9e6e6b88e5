-- uses: task_rosters
SELECT lead_id, deal_id, deal_task_id, t.code, m.id AS mall_id, region, area_code, province
FROM task_rosters t LEFT JOIN malls m ON m.code IS NOT DISTINCT FROM t.code
