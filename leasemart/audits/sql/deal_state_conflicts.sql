-- uses: milestones
SELECT
    deal_id, d.group_id, state, CASE state WHEN 5 THEN 'win' WHEN 6 THEN 'lose' END AS outcome_by_state,
    last_outcome AS outcome_by_comment
FROM deals d JOIN milestones ON deal_id = d.id
WHERE d.lead_id IN (SELECT id FROM leads) AND outcome_by_state IS DISTINCT FROM outcome_by_comment
