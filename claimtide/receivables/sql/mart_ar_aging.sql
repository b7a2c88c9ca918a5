-- Ratios are rounded in whole hundredths, since dividing decimals would go through floating point.
WITH cells AS (
    SELECT
        payer_id, payer_name, payer_type, bucket, place,
        count(*) AS claims, count(DISTINCT patient_id) AS patients, sum(balance) AS owed, sum(billed_amount) AS billed,
        count(*) FILTER (disputed) AS disputes, ifnull(sum(balance) FILTER (disputed), 0) AS in_dispute,
        sum(sum(balance)) OVER (PARTITION BY payer_id) AS payer_owes, sum(sum(balance)) OVER () AS all_owe
    FROM {aged_claims}
    WHERE is_open
    GROUP BY payer_id, payer_name, payer_type, bucket, place
)
SELECT
    md5(array_to_string([ifnull(length(v) || ':' || v, '-') FOR v IN [payer_id::VARCHAR, bucket]], '')) AS aging_id,
    payer_id::VARCHAR AS payer_id, payer_name, payer_type, bucket AS ar_aging_bucket, place AS ar_aging_bucket_order,
    claims AS claim_count, patients AS patient_count, owed AS outstanding_balance,
    (((owed * 200)::BIGINT // claims + 1) // 2) * 0.01 AS avg_balance_per_claim,
    billed AS total_billed, payer_owes AS payer_total_ar, all_owe AS grand_total_ar,
    (((owed * 2000000)::BIGINT // (payer_owes * 100)::BIGINT + 1) // 2) * 0.01 AS pct_of_payer_ar,
    (((owed * 2000000)::BIGINT // (all_owe * 100)::BIGINT + 1) // 2) * 0.01 AS pct_of_total_ar,
    disputes AS claims_with_open_denial, in_dispute AS balance_with_open_denial,
    ((disputes * 20000 // claims + 1) // 2) * 0.01 AS open_denial_rate_pct
FROM cells
