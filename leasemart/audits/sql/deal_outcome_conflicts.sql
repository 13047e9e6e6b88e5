-- uses: milestones
SELECT deal_id, n_closing, outcome AS first_outcome, last_outcome, shown_status
FROM milestones
WHERE lead_id IN (SELECT id FROM leads) AND n_closing > 0
    AND (last_outcome <> outcome OR shown_status IS DISTINCT FROM outcome)
