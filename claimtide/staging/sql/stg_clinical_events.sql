WITH events (record_kind, id, patient, parent, line, status, start_date, end_date) AS (
    SELECT 'THERAPY', therapy_id, patient_id, order_id, service_line, end_reason, start_date, end_date
    FROM raw_therapies
    UNION ALL
    SELECT 'ORDER', order_id, patient_id, referral_id, service_line, order_status, order_date, NULL
    FROM raw_orders
    UNION ALL
    SELECT 'REFERRAL', referral_id, patient_id, NULL, service_line, referral_status, received_at::DATE, NULL
    FROM raw_referrals
)
SELECT
    record_kind, id::VARCHAR AS record_id, patient::VARCHAR AS patient_id, parent::VARCHAR AS parent_id,
    upper(trim(line, ' ')) AS service_line, upper(trim(status, ' ')) AS status_code, start_date, end_date,
    patient IS NOT NULL AND start_date IS NOT NULL AND (end_date < start_date) IS NOT TRUE AS is_valid
FROM events
