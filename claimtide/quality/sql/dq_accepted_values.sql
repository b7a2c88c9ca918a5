SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_claims' AS model, 'claim_status_code' AS column_name, claim_status_code AS bad_value
    FROM {current_claims}
    WHERE bad_value NOT IN ('DRAFT', 'SUBMITTED', 'DENIED', 'APPEALED', 'BALANCE_DUE', 'PAID', 'WRITTEN_OFF', 'VOID')
    UNION ALL
    SELECT 'stg_claims', 'payer_type', payer_type FROM {current_claims}
    WHERE payer_type NOT IN ('COMMERCIAL', 'MEDICARE', 'MEDICAID', 'MANAGED_CARE', 'WORKERS_COMP', 'SELF_PAY')
    UNION ALL
    SELECT 'stg_denials', 'denial_category', denial_category FROM {denial_rows}
    WHERE denial_category NOT IN ('CLINICAL', 'ADMINISTRATIVE', 'AUTHORIZATION', 'CODING', 'DUPLICATE')
    UNION ALL
    SELECT 'stg_denials', 'appeal_status', appeal_status FROM {denial_rows}
    WHERE appeal_status NOT IN ('NOT_APPEALED', 'PENDING', 'UPHELD', 'OVERTURNED')
)
GROUP BY ALL
