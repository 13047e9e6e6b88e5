SELECT l.id AS lead_id, d.id AS deal_id, l.source, d.state FROM leads l LEFT JOIN deals d ON d.lead_id = l.id
