WITH kept AS (
    SELECT *, paid_date IS NOT NULL AND allowed_amount > 0 AS settled
    FROM {billed_claims}
    WHERE payer_id IS NOT NULL AND NOT is_void
), usual_names AS (
    SELECT DISTINCT ON (payer_id) payer_id, payer_name AS usual_name
    FROM (SELECT payer_id, payer_name, count(payer_name) AS uses FROM kept GROUP BY ALL)
    ORDER BY payer_id, uses DESC, payer_name
)
SELECT
    payer_id::VARCHAR AS payer_id, usual_name AS payer_name, count(*) AS claim_count,
    ifnull(sum(k.billed_amount), 0) AS billed_amount, ifnull(sum(k.paid_amount), 0) AS paid_amount,
    100 * sum(ifnull(k.paid_amount, 0)) FILTER (settled) / sum(allowed_amount) FILTER (settled) AS net_collection_pct,
    100 * mean(denied::INT) AS denial_rate_pct,
    median((paid_date - billed_date)::DOUBLE) FILTER (paid_date >= billed_date) AS median_days_to_pay,
    (rank() OVER (ORDER BY ifnull(sum(k.billed_amount), 0) DESC))::INT AS volume_rank
FROM kept k JOIN usual_names USING (payer_id)
GROUP BY payer_id, usual_name
