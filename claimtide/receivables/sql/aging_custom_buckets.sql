WITH ages AS (
    SELECT
        payer_id, balance,
        unnest(['TO_AS_OF', 'TO_PAYMENT']) AS basis, unnest([DATE '2025-12-31' - billed_date, age]) AS age
    FROM {current_claims}
    WHERE is_open
), placed AS (
    SELECT
        *,
        CASE WHEN age < 0 THEN 4 WHEN age <= 45 THEN 1 WHEN age <= 90 THEN 2 WHEN age <= 180 THEN 3 ELSE 4 END AS place
    FROM ages
)
SELECT
    basis, payer_id::VARCHAR AS payer_id, ['0-45', '46-90', '91-180', '180+'][place] AS bucket, place AS bucket_order,
    count(*) AS claim_count, sum(balance) AS outstanding_balance
FROM placed
GROUP BY ALL
