WITH cleaned AS (
    SELECT *, if(regexp_matches(primary_icd10_code, '(?s)([A-Z0-9].*){3}'), primary_icd10_code, NULL) AS clean_code
    FROM {current_claims}
)
SELECT payer_id::VARCHAR AS payer_id, CASE
    WHEN icd_code IS NOT NULL THEN 'LISTED'
    WHEN clean_code IS NOT NULL THEN 'UNLISTED'
    WHEN primary_icd10_code IS NOT NULL THEN 'INVALID'
    ELSE 'MISSING'
END AS outcome, clean_code, count(*) AS claim_count, ifnull(sum(billed_amount), 0) AS billed_amount
FROM cleaned LEFT JOIN icd_codes ON icd_code = clean_code
GROUP BY ALL
