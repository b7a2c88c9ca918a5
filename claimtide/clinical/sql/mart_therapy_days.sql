SELECT
    patient_id::VARCHAR AS patient_id, service_line, count(DISTINCT therapy_id) AS therapy_count,
    count(DISTINCT covered) AS therapy_days, min(covered) AS first_day, max(covered) AS last_day,
    greatest(max(gap), 0)::INT AS longest_gap_days, therapy_days / (max(covered) - min(covered) + 1) AS covered_share
FROM (
    SELECT *, covered - lag(covered) OVER (PARTITION BY patient_id, service_line ORDER BY covered) - 1 AS gap
    FROM {therapy_calendar}
)
GROUP BY patient_id, service_line
