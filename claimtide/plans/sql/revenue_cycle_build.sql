SELECT 'lookup' AS layer, 'icd_codes' AS relation_name, count(*) AS row_count, NULL::DECIMAL(24, 2) AS control_total
FROM icd_codes
UNION ALL SELECT 'lookup', 'denial_reasons', count(*), NULL FROM denial_reasons
UNION ALL SELECT 'staging', 'stg_claims', count(*), sum(outstanding_balance) FROM {stg_claims}
UNION ALL SELECT 'staging', 'stg_denials', count(*), sum(denied_amount) FROM {stg_denials}
UNION ALL SELECT 'staging', 'stg_patients', count(*), NULL FROM {stg_patients}
UNION ALL SELECT 'mart_rcm', 'mart_ar_aging', count(*), sum(outstanding_balance) FROM {mart_ar_aging}
UNION ALL SELECT 'mart_rcm', 'mart_denial_summary', count(*), sum(total_denied_amount) FROM {mart_denial_summary}
