-- The version that stands for each claim, with its age and whether it is an open receivable.
SELECT DISTINCT ON (claim_id)
    *,
    (ifnull(paid_date, DATE '2025-12-31') - billed_date)::INT AS age,
    (balance > 0.01 AND claim_status_code NOT IN ('PAID', 'WRITTEN_OFF', 'VOID')) IS TRUE AS is_open,
    claim_status_code IS NOT DISTINCT FROM 'VOID' AS is_void
FROM {claim_versions}
ORDER BY claim_id, updated_at DESC NULLS FIRST, load_seq DESC
