WITH served AS (FROM {current_claims} WHERE NOT is_void), therapies AS (
    SELECT therapy_id, patient_id, service_line, start_date, max(covered) AS last_day, count(*)::INT AS covered_days
    FROM {therapy_calendar}
    GROUP BY ALL
)
SELECT
    COLUMNS('_id$')::VARCHAR, service_line, start_date, last_day, covered_days,
    (SELECT max(service_date) FROM served s WHERE s.patient_id = t.patient_id AND service_date < start_date)
        AS previous_service_date
FROM therapies t
WHERE NOT EXISTS (FROM served s WHERE s.patient_id = t.patient_id AND service_date BETWEEN start_date AND last_day)
