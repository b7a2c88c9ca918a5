SELECT
    COLUMNS('_id$')::VARCHAR,
    service_date, billed_date, paid_date, posted_date,
    COLUMNS('_(amount|responsibility)$'),
    balance::DECIMAL(14, 2) AS outstanding_balance,
    claim_status_code, primary_icd10_code AS primary_diagnosis_code,
    procedure_code, revenue_code, place_of_service_code,
    payer_name, payer_type, plan_name, created_at, updated_at
FROM {current_claims}
