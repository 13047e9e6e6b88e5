-- uses: new_leads, new_deals, new_deal_tasks, new_deal_comments, new_user_access
WITH
    leads AS (FROM new_leads), deals AS (FROM new_deals), deal_tasks AS (FROM new_deal_tasks),
    deal_comments AS (FROM new_deal_comments), user_access AS (FROM new_user_access)
SELECT * FROM ${user_performance}
