SELECT DISTINCT
    denial_id::VARCHAR AS denial_id, d.claim_id::VARCHAR AS claim_id, d.created_at, load_seq, updated_at,
    v.payer_id::VARCHAR AS payer_id, (epoch_us(d.created_at) - epoch_us(updated_at)) / 1e6 AS lag_seconds
FROM {denial_rows} d JOIN {claim_versions} v ON v.claim_id = d.claim_id
WHERE claim_status_code = 'DENIED' AND abs(lag_seconds) <= 7 * 24 * 3600
