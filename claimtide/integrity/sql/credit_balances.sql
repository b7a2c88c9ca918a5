SELECT
    c.claim_id::VARCHAR AS claim_id, c.payer_id::VARCHAR AS payer_id, patient_id::VARCHAR AS patient_id,
    -balance AS credit_amount, -sum(least(amount, 0)) AS refunded_amount,
    greatest(credit_amount - refunded_amount, 0) AS refund_due,
    max(p.posted_date) FILTER (amount > 0) AS last_receipt_date,
    (DATE '2025-12-31' - last_receipt_date)::INT AS days_held
FROM {current_claims} c LEFT JOIN {distinct_payments} p ON p.claim_id = c.claim_id
WHERE balance < 0
GROUP BY c.claim_id, c.payer_id, patient_id, balance
