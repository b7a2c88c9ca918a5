SELECT
    posted_date, payment_source, count(*) AS payment_count, sum(amount) AS net_cash,
    sum(if(claim_id IS NULL, amount, 0)) AS unapplied_cash,
    count(*) FILTER (created_at::DATE > posted_date + 7) AS late_count
FROM {distinct_payments}
GROUP BY ALL
