SELECT
    COLUMNS('^(claim|patient|payer|order)_id$')::VARCHAR,
    trim(patient_name, ' ') AS patient_name, date_of_birth, service_date, billed_date, paid_date,
    COLUMNS('_amount$'),
    balance::DECIMAL(14, 2) AS outstanding_balance,
    payer_name, payer_type, plan_name, claim_status_code, primary_icd10_code AS primary_diagnosis_code, procedure_code,
    age AS days_outstanding, bucket AS ar_aging_bucket, place AS ar_aging_bucket_order,
    denials AS total_denials, disputed AS has_open_denial, last_denied AS most_recent_denial_date,
    denials > 0 AS has_been_denied, claim_status_code IS NOT DISTINCT FROM 'PAID' AS is_paid, is_open AS is_open_ar
FROM {aged_claims} LEFT JOIN {current_patients} USING (patient_id)
