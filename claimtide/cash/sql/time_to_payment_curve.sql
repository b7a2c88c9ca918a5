WITH observed AS (
    SELECT
        payer_id, (paid_date <= '2025-12-31') IS TRUE AS paid,
        (if(paid, paid_date, DATE '2025-12-31') - billed_date)::INT AS duration
    FROM {current_claims}
    WHERE billed_date <= '2025-12-31' AND (paid_date < billed_date) IS NOT TRUE
), steps AS (
    SELECT DISTINCT
        payer_id::VARCHAR AS payer_id, duration AS days_since_billing,
        count(*) OVER (PARTITION BY payer_id ORDER BY duration DESC) AS at_risk,
        count(*) FILTER (paid) OVER (PARTITION BY payer_id, duration) AS paid_claims
    FROM observed
)
SELECT *, product(1 - paid_claims / at_risk) OVER (PARTITION BY payer_id ORDER BY days_since_billing) AS unpaid_share
FROM steps
WHERE paid_claims > 0
