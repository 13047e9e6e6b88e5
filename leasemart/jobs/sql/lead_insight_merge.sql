-- uses: lead_insight, new_lead_insight
SELECT CASE WHEN o.lead_id IS NULL THEN 'insert' ELSE 'update' END AS action, n.*
FROM (FROM new_lead_insight EXCEPT FROM lead_insight) n
LEFT JOIN lead_insight o ON o.lead_id = n.lead_id AND o.deal_id IS NOT DISTINCT FROM n.deal_id
UNION ALL
SELECT 'delete', o.*
FROM lead_insight o
ANTI JOIN new_lead_insight n ON o.lead_id = n.lead_id AND o.deal_id IS NOT DISTINCT FROM n.deal_id
