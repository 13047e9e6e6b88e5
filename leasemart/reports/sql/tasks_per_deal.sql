SELECT d.id AS deal_id, count(t.id) AS n_tasks FROM deals d LEFT JOIN deal_tasks t ON t.deal_id = d.id GROUP BY d.id
