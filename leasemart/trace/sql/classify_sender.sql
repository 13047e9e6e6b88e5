SELECT id AS lead_id, user_id AS lead_user_id, if(user_id IS NULL, 'Tenant', 'Employee') AS lead_sender FROM leads
