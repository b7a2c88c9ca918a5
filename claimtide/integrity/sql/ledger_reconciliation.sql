WITH sides (claim, payer, is_claim, billed, paid, adjusted) AS (
    SELECT claim_id, payer_id, true, billed_amount, paid_amount, adjustment_amount FROM {current_claims}
    UNION ALL
    SELECT claim_id, NULL, false, -charge_amount, 0, 0 FROM (SELECT DISTINCT * FROM raw_charges)
    UNION ALL
    SELECT claim_id, NULL, false, 0, -amount, 0 FROM {distinct_payments}
    UNION ALL
    SELECT claim_id, NULL, false, 0, 0, -adjustment_amount FROM (SELECT DISTINCT * FROM raw_adjustments)
), netted AS (
    SELECT
        claim, max(payer) AS payer, bool_or(is_claim) AS has_claim, bool_or(NOT is_claim) AS has_entries,
        ifnull(sum(billed), 0) AS billed_difference, ifnull(sum(paid), 0) AS paid_difference,
        ifnull(sum(adjusted), 0) AS adjustment_difference
    FROM sides
    WHERE claim IS NOT NULL
    GROUP BY claim
)
SELECT claim::VARCHAR AS claim_id, payer::VARCHAR AS payer_id, CASE
    WHEN NOT has_claim THEN 'NO_CLAIM'
    WHEN NOT has_entries THEN 'NO_ENTRIES'
    WHEN greatest(abs(billed_difference), abs(paid_difference), abs(adjustment_difference)) > 0.01 THEN 'MISMATCH'
END AS finding, COLUMNS('_difference$')
FROM netted
WHERE finding IS NOT NULL
