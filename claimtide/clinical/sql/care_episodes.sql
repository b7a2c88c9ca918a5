WITH gaps AS (
    SELECT *, covered - lag(covered) OVER (PARTITION BY patient_id ORDER BY covered) - 1 AS gap FROM {therapy_calendar}
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 7) OVER (PARTITION BY patient_id ORDER BY covered) AS episode FROM gaps
)
SELECT
    patient_id::VARCHAR AS patient_id, episode::INT AS episode_number,
    min(covered) AS episode_start, max(covered) AS episode_end, count(DISTINCT therapy_id) AS therapy_count,
    (max(gap) FILTER (gap > 7))::INT AS gap_days, (gap_days <= 30) IS TRUE AS is_restart
FROM numbered
GROUP BY patient_id, episode
