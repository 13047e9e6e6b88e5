SELECT column_name, key_value, count(*) AS approx_count, (SELECT count(*) FROM deal_comments) AS n_total
FROM deal_comments UNPIVOT (key_value FOR column_name IN (deal_id, deal_task_id, user_id))
GROUP BY column_name, key_value
HAVING count(*) * 500 >= (SELECT count(*) FROM deal_comments)
