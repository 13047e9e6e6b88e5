SELECT d.id AS deal_id, d.group_id, d.created_at + INTERVAL 24 HOUR AS deadline, min(c.created_at) AS first_contact_at
FROM deals d
LEFT JOIN deal_comments c ON c.deal_id = d.id AND c.status = 'contacted'
GROUP BY d.id, d.group_id, deadline
HAVING deadline < (SELECT max(created_at) FROM deal_comments)
    AND (first_contact_at IS NULL OR first_contact_at > deadline)
