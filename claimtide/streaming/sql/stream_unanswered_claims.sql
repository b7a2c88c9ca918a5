WITH versions AS (FROM {claim_versions} WHERE updated_at IS NOT NULL), submitted AS (
    SELECT DISTINCT ON (claim_id) *
    FROM versions
    WHERE claim_status_code = 'SUBMITTED'
    ORDER BY claim_id, updated_at, load_seq DESC
)
SELECT
    s.claim_id::VARCHAR AS claim_id, s.payer_id::VARCHAR AS payer_id, s.updated_at AS submitted_at,
    s.updated_at + INTERVAL 45 DAYS AS due_at, min(a.updated_at) AS answered_at
FROM submitted s LEFT JOIN versions a
    ON a.claim_id = s.claim_id AND a.updated_at > s.updated_at
    AND a.claim_status_code IN ('DENIED', 'APPEALED', 'BALANCE_DUE', 'PAID', 'WRITTEN_OFF', 'VOID')
GROUP BY s.claim_id, s.payer_id, s.updated_at
HAVING due_at < '2026-01-01' AND (answered_at <= due_at) IS NOT TRUE
