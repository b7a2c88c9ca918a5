WITH RECURSIVE below (icd_code, code) AS (
    SELECT icd_code, icd_code FROM icd_codes
    UNION
    SELECT below.icd_code, child.icd_code FROM below JOIN icd_codes child ON child.parent_code = below.code
)
SELECT
    icd_code,
    count(claim_id) FILTER (code = icd_code) AS own_claims,
    count(claim_id) AS total_claims,
    count(DISTINCT patient_id) AS total_patients,
    ifnull(sum(balance), 0) AS total_balance
FROM below LEFT JOIN (FROM {current_claims} WHERE is_open) ON primary_icd10_code = code
GROUP BY ALL
