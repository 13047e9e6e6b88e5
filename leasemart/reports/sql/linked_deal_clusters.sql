WITH RECURSIVE links AS (SELECT DISTINCT area_id, deal_id FROM area_deals WHERE deal_id IN (SELECT id FROM deals)),
reached AS (
    SELECT id AS deal_id, id AS other_id FROM deals
    UNION
    SELECT r.deal_id, b.deal_id
    FROM reached r JOIN links a ON a.deal_id = r.other_id JOIN links b ON b.area_id = a.area_id
)
SELECT
    deal_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT lead_id) OVER (PARTITION BY cluster_id) AS n_leads
FROM (SELECT deal_id, min(other_id) AS cluster_id FROM reached GROUP BY deal_id)
JOIN deals ON deals.id = deal_id
