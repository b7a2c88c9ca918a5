SELECT DISTINCT ON (claim_id)
    claim_id, line_id, file_name, payer_id, upper(claim_status_code) AS claim_status_code,
    ifnull(billed_amount, 0) - (ifnull(paid_amount, 0) + ifnull(adjustment_amount, 0)) AS outstanding_balance,
    updated_at
FROM {claim_export_ingest}
WHERE reject_reason IS NULL
ORDER BY claim_id, updated_at DESC NULLS FIRST, line_id DESC
