WITH paid AS (
    SELECT claim_id, payer_id, paid_amount, sum(paid_amount) OVER (ORDER BY claim_id) AS cumulative_paid
    FROM {current_claims}
    WHERE paid_amount > 0
), points AS (
    SELECT unnest(generate_series(25000, ceil(sum(paid_amount))::BIGINT, 50000)) AS dollar FROM paid
)
SELECT
    claim_id::VARCHAR AS claim_id, payer_id::VARCHAR AS payer_id, paid_amount, cumulative_paid,
    count(*) AS hits, count(*) * 50000.00 AS represented_amount
FROM paid JOIN points ON dollar > cumulative_paid - paid_amount AND dollar <= cumulative_paid
GROUP BY ALL
