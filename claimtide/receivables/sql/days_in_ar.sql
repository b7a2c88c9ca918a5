WITH payers AS (
    SELECT
        payer_id::VARCHAR AS payer_id,
        ifnull(sum(balance) FILTER (is_open), 0) AS open_ar,
        ifnull(sum(billed_amount) FILTER (billed_date BETWEEN '2025-10-03' AND '2025-12-31' AND NOT is_void), 0)
            AS billed_last_90_days
    FROM {current_claims}
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN billed_last_90_days > 0 THEN 90 * open_ar / billed_last_90_days END AS days_in_ar,
    (SELECT 90 * sum(open_ar) / sum(billed_last_90_days) FROM payers HAVING sum(billed_last_90_days) > 0)
        AS overall_days_in_ar
FROM payers
