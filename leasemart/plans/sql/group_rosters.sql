-- uses: roster_entries
SELECT group_id, CAST(row_number() OVER (PARTITION BY group_id ORDER BY user_id) AS INT) AS member_no,
    * EXCLUDE (group_id)
FROM roster_entries
