SELECT
    CASE grouping(payer_type, payer_id, plan_name)
        WHEN 0 THEN 'PLAN' WHEN 1 THEN 'PAYER' WHEN 3 THEN 'TYPE' ELSE 'TOTAL'
    END AS rollup_level,
    payer_type, payer_id::VARCHAR AS payer_id, plan_name,
    count(*) AS claim_count, count(DISTINCT patient_id) AS patient_count, sum(balance) AS outstanding_balance,
    ifnull(sum(balance) FILTER (age > 90), 0) AS balance_over_90,
    sum(balance * age::DOUBLE) FILTER (age >= 0) / sum(balance) FILTER (age >= 0) AS weighted_age_days
FROM {current_claims}
WHERE is_open
GROUP BY ROLLUP (payer_type, payer_id, plan_name)
HAVING count(*) > 0
