-- One version per claim and update time.
SELECT DISTINCT ON (claim_id, updated_at)
    *, (balance > 0.01 AND claim_status_code NOT IN ('PAID', 'WRITTEN_OFF', 'VOID')) IS TRUE AS is_open
FROM {claim_versions}
WHERE updated_at IS NOT NULL
ORDER BY claim_id, updated_at, load_seq DESC
