WITH versions AS (FROM {claim_versions})
SELECT
    d.denial_id::VARCHAR AS denial_id, d.claim_id::VARCHAR AS claim_id, d.denial_date,
    v.updated_at AS version_updated_at, v.payer_id::VARCHAR AS payer_id, v.claim_status_code,
    v.primary_icd10_code AS primary_diagnosis_code, v.balance AS outstanding_balance,
    (SELECT count(*) FROM versions l WHERE l.claim_id = d.claim_id AND l.updated_at >= d.denial_date) AS later_versions
FROM (SELECT DISTINCT denial_id, claim_id, denial_date FROM {denial_rows}) d
LEFT JOIN versions v ON v.claim_id = d.claim_id AND v.updated_at < d.denial_date
WHERE d.claim_id IS NOT NULL AND d.denial_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY d.denial_id, d.claim_id, d.denial_date ORDER BY v.updated_at DESC, v.load_seq DESC
) = 1
