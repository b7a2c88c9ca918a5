-- The de-identified extract, but with the ids that its tokens stand for.
WITH coarse AS (
    SELECT
        c.*, year(service_date) AS service_year,
        service_year - year(nullif(date_of_birth, DATE '1900-01-01')) AS years,
        CASE WHEN years < 0 THEN NULL WHEN years < 18 THEN '0-17' WHEN years < 45 THEN '18-44'
            WHEN years < 65 THEN '45-64' WHEN years >= 65 THEN '65+' END AS age_band
    FROM {current_claims} c LEFT JOIN {current_patients} USING (patient_id)
), judged AS (
    SELECT *, count(DISTINCT patient_id)
        OVER (PARTITION BY service_year, age_band, payer_type, primary_icd10_code) >= 5 AS is_common
    FROM coarse
), levelled AS (
    SELECT *, CASE
        WHEN is_common THEN 0
        WHEN count(DISTINCT patient_id) OVER (PARTITION BY is_common, service_year, age_band, payer_type) >= 5 THEN 1
        ELSE 2
    END AS suppression_level
    FROM judged
)
SELECT
    claim_id, patient_id, CASE WHEN suppression_level < 2 THEN service_year END AS service_year,
    CASE WHEN suppression_level < 2 THEN age_band END AS age_band,
    CASE WHEN suppression_level < 2 THEN payer_type END AS payer_type,
    CASE WHEN is_common THEN primary_icd10_code END AS primary_diagnosis_code,
    suppression_level, claim_status_code, billed_amount, paid_amount
FROM levelled
