SELECT
    c.claim_id::VARCHAR AS claim_id, payer_id::VARCHAR AS payer_id, claim_status_code, balance AS outstanding_balance,
    updated_at, load_seq, (SELECT min(load_date) FROM raw_claims r WHERE r.claim_id = c.claim_id) AS first_load_date
FROM {current_claims} c
