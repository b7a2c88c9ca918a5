WITH shares AS (
    SELECT
        patient_id, claim_id, service_date, patient_responsibility, ifnull(paid, 0) AS patient_paid,
        patient_responsibility - patient_paid AS amount_due
    FROM {current_claims}
    LEFT JOIN (
        SELECT claim_id, sum(amount) AS paid FROM {distinct_payments} WHERE payment_source = 'PATIENT' GROUP BY ALL
    ) USING (claim_id)
    WHERE patient_id IS NOT NULL AND NOT is_void AND claim_status_code IS DISTINCT FROM 'WRITTEN_OFF'
)
SELECT
    s.patient_id::VARCHAR AS patient_id, trim(patient_name, ' ') AS patient_name,
    (row_number() OVER (PARTITION BY s.patient_id ORDER BY service_date NULLS LAST, s.claim_id))::INT AS line_number,
    s.claim_id::VARCHAR AS claim_id, service_date, patient_responsibility, patient_paid, amount_due,
    sum(amount_due) OVER (PARTITION BY s.patient_id) AS statement_total
FROM shares s LEFT JOIN {current_patients} p ON p.patient_id = s.patient_id
WHERE amount_due <> 0
QUALIFY statement_total > 0.01
