-- The version that stands for each patient, as delivered.
SELECT DISTINCT ON (patient_id) *
FROM raw_patients
WHERE patient_id IS NOT NULL
ORDER BY patient_id, updated_at DESC NULLS FIRST, load_seq DESC
