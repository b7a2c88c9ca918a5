WITH served AS (
    SELECT
        c.*, upper(trim(service_line, ' ')) AS line,
        CASE WHEN billed_date >= service_date THEN (billed_date - service_date)::INT END AS delay
    FROM {current_claims} c LEFT JOIN raw_orders USING (order_id)
    WHERE service_date IS NOT NULL AND NOT is_void
)
SELECT
    date_trunc('month', service_date)::DATE AS service_month, line AS service_line, count(*) AS claim_count,
    count(*) - count(billed_date) AS unbilled_claims,
    ifnull(sum(billed_amount) FILTER (billed_date IS NULL), 0) AS unbilled_amount,
    count(*) FILTER (delay > 30) AS late_claims, mean(delay) AS avg_lag_days,
    list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_lag_days
FROM served
GROUP BY ALL
