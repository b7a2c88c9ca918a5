WITH unbilled AS (
    SELECT *, service_date + filing_days AS filing_deadline, (filing_deadline - DATE '2025-12-31')::INT AS days_left
    FROM {claims_under_contract}
    WHERE billed_date IS NULL AND ifnull(claim_status_code, 'DRAFT') IN ('DRAFT', 'ON_HOLD')
)
SELECT
    u.claim_id::VARCHAR AS claim_id, payer_id::VARCHAR AS payer_id, service_date, billed_amount,
    contract_id::VARCHAR AS contract_id, filing_deadline, days_left,
    CASE WHEN days_left > 30 THEN 'NOT_DUE' WHEN days_left >= 0 THEN 'DUE_SOON' WHEN days_left < 0 THEN 'EXPIRED'
        ELSE 'UNKNOWN' END AS risk,
    CASE WHEN days_left >= 0 THEN row_number() OVER (
        PARTITION BY days_left >= 0 ORDER BY days_left, billed_amount DESC NULLS LAST, u.claim_id
    ) END AS priority
FROM unbilled u
