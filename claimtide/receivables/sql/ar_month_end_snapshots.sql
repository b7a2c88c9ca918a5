SELECT
    snapshot_date, payer_id::VARCHAR AS payer_id, state AS ar_aging_bucket,
    count(*) AS claim_count, sum(balance) AS outstanding_balance
FROM {month_end_claims}
WHERE is_open
GROUP BY ALL
