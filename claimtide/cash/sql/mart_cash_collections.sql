SELECT
    posted_date, payer_id::VARCHAR AS payer_id, count(*) AS claim_count,
    ifnull(sum(paid_amount), 0) AS cash_posted,
    ifnull(sum(allowed_amount), 0) - ifnull(sum(patient_responsibility), 0) AS expected_cash,
    cash_posted - expected_cash AS variance,
    100 * variance / nullif(expected_cash, 0) AS variance_pct,
    10 * abs(variance) > abs(expected_cash) AS is_flagged
FROM {current_claims}
WHERE posted_date IS NOT NULL
GROUP BY posted_date, payer_id
