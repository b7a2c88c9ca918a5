WITH weekly AS (
    SELECT payer_id, date_trunc('week', denial_date)::DATE AS monday, count(DISTINCT denial_id) AS denials
    FROM {denial_rows}
    WHERE payer_id IS NOT NULL AND denial_date <= '2025-12-31'
    GROUP BY ALL
), baselines AS (
    SELECT w.*, ifnull(p.denials, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 9))::INT AS back FROM weekly) w
    LEFT JOIN weekly p ON p.payer_id = w.payer_id AND p.monday = w.monday - 7 * back
)
SELECT
    payer_id::VARCHAR AS payer_id, monday AS denial_week, denials AS denial_count,
    mean(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev,
    denials >= 3 AND denials > baseline_mean + 3 * baseline_stddev + 1e-9 AS is_spike
FROM baselines
GROUP BY payer_id, monday, denials
