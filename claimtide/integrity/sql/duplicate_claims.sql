SELECT
    c.claim_id::VARCHAR AS claim_id, (first_value(c.claim_id) OVER service)::VARCHAR AS original_claim_id,
    c.patient_id::VARCHAR AS patient_id, service_date, billed_amount, count(*) OVER service AS set_size,
    (billed_date - first_value(billed_date) OVER service)::INT AS days_after_original,
    (paid_amount > 0 AND first_value(paid_amount) OVER service > 0) IS TRUE AS both_paid
FROM {current_claims} c
WHERE NOT is_void AND COLUMNS('^(patient_id|service_date|procedure_code|billed_amount)$') IS NOT NULL
WINDOW service AS (
    PARTITION BY c.patient_id, service_date, procedure_code, billed_amount
    ORDER BY billed_date NULLS LAST, c.claim_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER service > 1
