SELECT 'icd_codes' AS list_name, icd_code AS code, description, parent_code, is_billable
FROM icd_codes
UNION ALL BY NAME
SELECT 'denial_reasons' AS list_name, denial_reason_code AS code, description, denial_category, appeal_window_days
FROM denial_reasons
