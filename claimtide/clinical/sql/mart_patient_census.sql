WITH calendar AS (FROM {therapy_calendar}), everyone AS (
    SELECT covered, count(DISTINCT patient_id) AS all_lines_patients FROM calendar GROUP BY ALL
)
SELECT
    covered AS census_date, service_line, count(DISTINCT patient_id) AS active_patients, count(*) AS active_therapies,
    count(*) FILTER (start_date = covered) AS therapies_started, all_lines_patients
FROM calendar JOIN everyone USING (covered)
GROUP BY ALL
