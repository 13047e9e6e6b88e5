SELECT id AS lead_id, created_at AS lead_created_at, dayname(created_at) AS lead_created_day_of_week FROM leads
