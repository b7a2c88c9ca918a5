WITH judged AS (
    SELECT *, CASE
        WHEN balance < 0 THEN 'CREDIT'
        WHEN balance <= 0.01 THEN 'SETTLED'
        WHEN claim_status_code IS NULL THEN 'NO_STATUS'
        WHEN NOT is_open THEN 'CLOSED'
        WHEN billed_date IS NULL THEN 'NO_BILLED_DATE'
        WHEN age < 0 THEN 'NEGATIVE_AGE'
        ELSE 'AGED'
    END AS disposition
    FROM {current_claims}
)
SELECT
    payer_id::VARCHAR AS payer_id, disposition, disposition IN ('NO_BILLED_DATE', 'NEGATIVE_AGE', 'AGED') AS in_mart,
    count(*) AS claim_count, sum(balance) AS balance
FROM judged
GROUP BY ALL
