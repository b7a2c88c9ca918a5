WITH monthly AS (
    SELECT
        payer_id::VARCHAR AS payer_id, date_trunc('month', billed_date)::DATE AS billed_month,
        count(*) AS billed_claims, count(*) FILTER (paid_amount > 0 AND NOT denied) AS first_pass_claims,
        count(*) FILTER (denied) AS denied_claims, count(*) FILTER (paid_amount > 0 AND denied) AS reworked_claims
    FROM {billed_claims}
    GROUP BY ALL
)
SELECT
    *,
    100 * first_pass_claims / nullif(first_pass_claims + denied_claims, 0) AS first_pass_pct,
    100 * sum(first_pass_claims) OVER lately / nullif(sum(first_pass_claims + denied_claims) OVER lately, 0)
        AS trailing_pct
FROM monthly
WINDOW lately AS (PARTITION BY payer_id ORDER BY billed_month RANGE INTERVAL 2 MONTHS PRECEDING)
