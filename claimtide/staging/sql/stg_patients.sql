SELECT
    patient_id::VARCHAR AS patient_id,
    trim(patient_name, ' ') AS patient_name,
    date_of_birth,
    COLUMNS('_insurance_id$')::VARCHAR
FROM {current_patients}
