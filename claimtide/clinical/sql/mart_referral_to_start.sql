WITH waits AS (
    SELECT received_at, upper(trim(service_line, ' ')) AS line, (
        SELECT min(start_date) FROM raw_therapies JOIN raw_orders o USING (order_id) WHERE o.referral_id = r.referral_id
    ) - received_at::DATE AS wait
    FROM raw_referrals r
    WHERE received_at IS NOT NULL
)
SELECT
    date_trunc('month', received_at)::DATE AS referral_month, line AS service_line, count(*) AS referral_count,
    count(*) FILTER (wait >= 0) AS started_count, count(*) FILTER (wait < 0) AS backdated_count,
    mean(wait) FILTER (wait >= 0) AS avg_days_to_start, median(wait::DOUBLE) FILTER (wait >= 0) AS median_days_to_start,
    max(wait::INT) FILTER (wait >= 0) AS max_days_to_start
FROM waits
GROUP BY ALL
