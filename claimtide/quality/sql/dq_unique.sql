SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_denials' AS model, denial_id FROM {stg_denials}
    UNION ALL BY NAME
    SELECT 'mart_ar_aging' AS model, payer_id, ar_aging_bucket FROM {mart_ar_aging}
    UNION ALL BY NAME
    SELECT 'mart_denial_summary' AS model, denial_month, payer_id, denial_reason_code FROM {mart_denial_summary}
)
GROUP BY ALL
HAVING row_count > 1
