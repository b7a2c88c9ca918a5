WITH monthly AS (
    SELECT
        date_trunc('month', posted_date)::DATE AS posted_month, payer_id::VARCHAR AS payer_id, payment_source,
        count(*) AS payment_count, sum(greatest(amount, 0)) AS receipts, sum(least(amount, 0)) AS refunds,
        sum(amount) AS net_cash,
        sum(if(EXISTS (FROM raw_claims c WHERE c.claim_id = p.claim_id), 0, amount)) AS unapplied_cash
    FROM {distinct_payments} p
    WHERE posted_date IS NOT NULL
    GROUP BY posted_month, payer_id, payment_source
)
SELECT m.*, others.*
FROM monthly m, LATERAL (
    SELECT
        sum(if(o.posted_month + INTERVAL 1 MONTH = m.posted_month, o.net_cash, 0)) AS prior_month_cash,
        sum(if(year(o.posted_month) = year(m.posted_month), o.net_cash, 0)) AS year_to_date_cash
    FROM monthly o
    WHERE o.posted_month <= m.posted_month
        AND o.payer_id IS NOT DISTINCT FROM m.payer_id AND o.payment_source IS NOT DISTINCT FROM m.payment_source
) others
