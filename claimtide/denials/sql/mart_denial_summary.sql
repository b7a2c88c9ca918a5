-- Ratios are rounded in whole hundredths, since dividing decimals would go through floating point.
WITH cells AS (
    SELECT
        denial_date - (day(denial_date) - 1)::INT AS denial_month, COLUMNS('^payer_'),
        denial_reason_code AS code, denial_reason_description AS wording, denial_category AS category,
        count(DISTINCT denial_id) AS denials, count(DISTINCT claim_id) AS claims, count(DISTINCT patient_id) AS people,
        sum(denied_amount) AS lost, mean(denied_amount) AS mean_lost, sum(recovered_amount) AS won,
        count(*) FILTER (is_recovered) AS wins, count(*) FILTER (is_open) AS waiting,
        mean(resolved_date - denial_date) AS mean_days
    FROM {recent_denials}
    GROUP BY ALL
)
SELECT
    md5(array_to_string([ifnull(length(v) || ':' || v, '-') FOR v IN [denial_month::VARCHAR, payer_id, code]], ''))
        AS denial_summary_id,
    denial_month, payer_id, payer_name, payer_type,
    code AS denial_reason_code, wording AS denial_reason_description, category AS denial_category,
    denials AS denial_count, claims AS affected_claims, people AS affected_patients,
    lost AS total_denied_amount, mean_lost AS avg_denied_amount, won AS total_recovered_amount,
    wins AS recovered_count, waiting AS open_count,
    ((wins * 20000 // denials + 1) // 2) * 0.01 AS recovery_rate_pct,
    sign(won) * sign(lost) * ((abs(won * 2000000)::BIGINT // nullif(abs(lost * 100)::BIGINT, 0) + 1) // 2) * 0.01
        AS recovery_dollar_rate_pct,
    mean_days AS avg_days_to_resolve,
    sum(lost) OVER (
        PARTITION BY payer_id
        ORDER BY
            denial_month, payer_name NULLS FIRST, payer_type NULLS FIRST,
            code NULLS FIRST, wording NULLS FIRST, category NULLS FIRST
    ) AS cumulative_denied_by_payer
FROM cells
