-- Current claims that were billed, and whether any denial names them.
SELECT *, EXISTS (FROM {denial_rows} d WHERE d.claim_id = c.claim_id) AS denied
FROM {current_claims} c
WHERE billed_date IS NOT NULL
