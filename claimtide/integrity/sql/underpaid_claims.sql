WITH short AS (
    SELECT
        c.claim_id::VARCHAR AS claim_id, c.payer_id::VARCHAR AS payer_id, procedure_code,
        allowed_amount - ifnull(patient_responsibility, 0) AS expected_amount, sum(amount) AS payer_paid,
        expected_amount - payer_paid AS shortfall
    FROM {current_claims} c JOIN {distinct_payments} p ON p.claim_id = c.claim_id
    WHERE payment_source = 'PAYER' AND NOT is_void
    GROUP BY c.claim_id, c.payer_id, procedure_code, allowed_amount, patient_responsibility
    HAVING shortfall > 0.01
)
SELECT *, sum(shortfall) OVER (PARTITION BY payer_id) AS payer_shortfall FROM short
