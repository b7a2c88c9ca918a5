WITH billed AS (
    SELECT
        claim_id, payer_id, line,
        count(*) OVER book AS billed_claims, 100 * mean(denied::INT) OVER book AS any_reason_rate_pct
    FROM {billed_claims}
    LEFT JOIN (SELECT order_id, upper(trim(service_line, ' ')) AS line FROM raw_orders) USING (order_id)
    WINDOW book AS (PARTITION BY payer_id, line)
)
SELECT
    billed.payer_id::VARCHAR AS payer_id, line AS service_line, denial_reason_code, billed_claims,
    count(DISTINCT claim_id) AS denied_claims, 100 * denied_claims / billed_claims AS denial_rate_pct,
    any_reason_rate_pct
FROM billed JOIN {denial_rows} USING (claim_id)
GROUP BY billed.payer_id, line, denial_reason_code, billed_claims, any_reason_rate_pct
