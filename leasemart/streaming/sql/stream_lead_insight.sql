-- uses: new_lead_insight
SELECT * FROM new_lead_insight
