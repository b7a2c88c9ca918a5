WITH latest AS (FROM {month_end_claims} WHERE snapshot_date = '2025-12-31'), hindsight AS (
    SELECT
        past.payer_type, past.state AS bucket, past.balance,
        least(greatest(ifnull(c.paid_amount, 0) - ifnull(past.paid_amount, 0), 0), past.balance) AS collected
    FROM {month_end_claims} past JOIN latest c USING (claim_id)
    WHERE past.snapshot_date = '2024-12-31' AND past.is_open
), today AS (
    SELECT payer_type, state AS ar_aging_bucket, count(*) AS claim_count, sum(balance) AS outstanding_balance
    FROM latest
    WHERE is_open
    GROUP BY ALL
)
SELECT
    today.*,
    ifnull(sum(balance) FILTER (h.payer_type IS NOT DISTINCT FROM today.payer_type), 0) AS hindsight_balance,
    ifnull(sum(collected) FILTER (h.payer_type IS NOT DISTINCT FROM today.payer_type), 0) AS hindsight_collected,
    1 - if(hindsight_balance > 0, hindsight_collected / hindsight_balance, sum(collected) / sum(balance)) AS loss_rate,
    loss_rate * outstanding_balance AS reserve_amount
FROM today LEFT JOIN hindsight h ON bucket = ar_aging_bucket
GROUP BY today.payer_type, ar_aging_bucket, claim_count, outstanding_balance
