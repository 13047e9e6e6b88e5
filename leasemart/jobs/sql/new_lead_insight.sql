-- uses: new_leads, new_deals, new_deal_tasks, new_deal_comments
WITH
    leads AS (FROM new_leads), deals AS (FROM new_deals),
    deal_tasks AS (FROM new_deal_tasks), deal_comments AS (FROM new_deal_comments)
SELECT * FROM ${lead_insight}
