-- Cents, half cents and quarter cents are all exact as doubles.
WITH centred AS (
    SELECT *, (billed_amount * 100)::BIGINT::DOUBLE AS cents, median(cents) OVER (PARTITION BY procedure_code) AS middle
    FROM {current_claims}
    WHERE procedure_code IS NOT NULL AND billed_amount IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY procedure_code) >= 20
), spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY procedure_code) AS deviation FROM centred
)
SELECT
    claim_id::VARCHAR AS claim_id, payer_id::VARCHAR AS payer_id, procedure_code, billed_amount,
    middle / 100 AS median_billed, deviation / 100 AS median_deviation, (cents - middle) / deviation AS score
FROM spread
WHERE deviation > 0 AND abs(cents - middle) > 6 * deviation
