-- uses: group_members
SELECT group_id, type, access_id, user_id, role
FROM group_members
WHERE (type = 'mall' AND role IN ('hq_manager', 'area_manager', 'region_manager')) IS NOT TRUE
