SELECT
    payer_id::VARCHAR AS payer_id, bucket AS ar_aging_bucket,
    count(*) AS claim_count, sum(balance) AS outstanding_balance
FROM {aged_claims}
WHERE is_open
GROUP BY ALL
