SELECT
    c.payer_id::VARCHAR AS payer_id,
    row_number() OVER (PARTITION BY c.payer_id ORDER BY disputed DESC, balance DESC, c.claim_id)::INT AS review_rank,
    c.claim_id::VARCHAR AS claim_id, balance AS outstanding_balance, age AS days_outstanding,
    disputed AS has_open_denial, count(*) OVER (PARTITION BY c.payer_id) AS payer_open_claims
FROM {aged_claims} c
WHERE is_open
QUALIFY review_rank <= 25
