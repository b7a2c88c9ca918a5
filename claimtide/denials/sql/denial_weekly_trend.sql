WITH weekly AS (
    SELECT
        payer_id, date_trunc('week', denial_date)::DATE AS monday, count(DISTINCT denial_id) AS denials,
        ifnull(sum(denied_amount), 0) AS lost, mean(resolved_date - denial_date) AS mean_days
    FROM {recent_denials}
    GROUP BY ALL
)
SELECT
    w.payer_id, w.monday AS denial_week, w.denials AS denial_count, ifnull(p.denials, 0) AS previous_week_count,
    w.lost AS denied_amount, sum(w.lost) OVER (PARTITION BY w.payer_id ORDER BY w.monday) AS cumulative_denied,
    w.mean_days AS avg_days_to_resolve
FROM weekly w LEFT JOIN weekly p ON p.payer_id IS NOT DISTINCT FROM w.payer_id AND p.monday = w.monday - 7
