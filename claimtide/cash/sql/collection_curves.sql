WITH billed AS (
    SELECT claim_id, billed_amount, date_trunc('month', billed_date)::DATE AS billed_month
    FROM {current_claims}
    WHERE billed_date <= '2025-12-31'
), grid AS (
    SELECT
        billed_month, ifnull(sum(billed_amount), 0) AS cohort_billed,
        unnest(generate_series(0, date_diff('month', billed_month, DATE '2025-12-01')))::INT AS months_since_billing
    FROM billed
    GROUP BY billed_month
), cash AS (
    SELECT
        billed_month, greatest(date_diff('month', billed_month, posted_date), 0)::INT AS months_since_billing,
        sum(amount) AS amount
    FROM billed JOIN {distinct_payments} USING (claim_id)
    WHERE posted_date <= '2025-12-31'
    GROUP BY ALL
)
SELECT
    billed_month, months_since_billing, cohort_billed, ifnull(amount, 0) AS collected,
    sum(collected) OVER (PARTITION BY billed_month ORDER BY months_since_billing) AS cumulative_collected,
    100 * cumulative_collected / nullif(cohort_billed, 0) AS collected_pct
FROM grid LEFT JOIN cash USING (billed_month, months_since_billing)
