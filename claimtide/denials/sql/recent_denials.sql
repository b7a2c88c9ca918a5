-- Denial rows inside the lookback, with the payer of their current claim.
SELECT d.* EXCLUDE (payer_id), c.payer_id::VARCHAR AS payer_id, c.payer_name, c.payer_type
FROM {denial_rows} d LEFT JOIN {current_claims} c USING (claim_id)
WHERE denial_date >= '2025-10-02'
