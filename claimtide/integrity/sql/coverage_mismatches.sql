WITH covered AS (
    SELECT DISTINCT ON (claim_id) c.*, p.load_seq AS record, primary_insurance_id, secondary_insurance_id
    FROM {current_claims} c
    LEFT JOIN raw_patients p ON p.patient_id = c.patient_id AND p.updated_at::DATE <= service_date
    WHERE c.patient_id IS NOT NULL AND payer_id IS NOT NULL AND service_date IS NOT NULL AND NOT is_void
    ORDER BY claim_id, p.updated_at DESC, p.load_seq DESC
)
SELECT
    claim_id::VARCHAR AS claim_id, c.patient_id::VARCHAR AS patient_id, c.payer_id::VARCHAR AS payer_id, service_date,
    balance AS outstanding_balance,
    CASE
        WHEN record IS NULL THEN 'NO_RECORD'
        WHEN coalesce(c.primary_insurance_id, c.secondary_insurance_id) IS NULL THEN 'NO_INSURER'
        ELSE 'OTHER_PAYER'
    END AS finding,
    c.primary_insurance_id::VARCHAR AS primary_insurance_id,
    c.secondary_insurance_id::VARCHAR AS secondary_insurance_id,
    EXISTS (
        FROM raw_patients p
        WHERE p.patient_id = c.patient_id AND p.updated_at::DATE > service_date
            AND c.payer_id IN (p.primary_insurance_id, p.secondary_insurance_id)
    ) AS listed_later
FROM covered c
WHERE (c.payer_id IN (c.primary_insurance_id, c.secondary_insurance_id)) IS NOT TRUE
