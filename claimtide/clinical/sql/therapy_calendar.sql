-- One row for every day that a usable therapy covers.
SELECT
    therapy_id, patient_id, upper(trim(service_line, ' ')) AS service_line, start_date,
    unnest(generate_series(start_date, least(end_date, DATE '2025-12-31'), INTERVAL 1 DAY))::DATE AS covered
FROM raw_therapies
WHERE patient_id IS NOT NULL AND start_date <= '2025-12-31' AND (end_date < start_date) IS NOT TRUE
