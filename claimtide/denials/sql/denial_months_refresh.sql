SELECT
    date_trunc('month', denial_date)::DATE AS denial_month, payer_id::VARCHAR AS payer_id, denial_category,
    count(DISTINCT denial_id) AS denial_count, count(DISTINCT claim_id) AS affected_claims,
    ifnull(sum(denied_amount), 0) AS denied_amount, ifnull(sum(recovered_amount), 0) AS recovered_amount,
    max(max(if(created_at >= '2025-12-01', 2, 1))) OVER (PARTITION BY denial_month) AS last_delivery
FROM {denial_rows}
WHERE denial_date IS NOT NULL
GROUP BY denial_month, payer_id, denial_category
