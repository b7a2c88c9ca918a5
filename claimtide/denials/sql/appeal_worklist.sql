WITH candidates AS (
    SELECT denial_id, claim_id AS claim, denial_date + ifnull(appeal_window_days, 90) AS deadline
    FROM {denial_rows} LEFT JOIN denial_reasons USING (denial_reason_code)
    WHERE resolved_date IS NULL AND appeal_status = 'NOT_APPEALED' AND deadline >= '2025-12-31'
)
SELECT
    claim::VARCHAR AS claim_id, payer_id::VARCHAR AS payer_id, balance AS outstanding_balance,
    count(DISTINCT denial_id) AS denial_count, min(deadline) AS appeal_deadline,
    (appeal_deadline - DATE '2025-12-31')::INT AS days_left,
    row_number() OVER (ORDER BY min(deadline), balance DESC, claim) AS priority
FROM candidates JOIN {current_claims} c ON c.claim_id = claim
WHERE balance > 0.01
GROUP BY claim, payer_id, balance
