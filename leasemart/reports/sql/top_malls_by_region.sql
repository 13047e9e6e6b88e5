-- uses: milestones, locations
SELECT
    region, (row_number() OVER (PARTITION BY region ORDER BY n_won DESC, n_deals DESC, mall_id))::INT AS mall_rank,
    * EXCLUDE (region)
FROM (
    SELECT mall_region AS region, mall_id, mall_name, count(*) AS n_deals, count(*) FILTER (outcome = 'win') AS n_won
    FROM locations JOIN milestones USING (deal_id)
    WHERE is_reported AND mall_id IN (SELECT id FROM malls)
    GROUP BY ALL
)
QUALIFY mall_rank <= 5
