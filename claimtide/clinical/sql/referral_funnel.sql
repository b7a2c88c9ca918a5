WITH referred_claims AS (
    SELECT referral_id, billed_date, paid_amount FROM {current_claims} JOIN raw_orders USING (order_id)
), stages AS (
    SELECT
        source_id,
        upper(trim(referral_status, ' ')) = 'ACCEPTED' AS is_accepted,
        referral_id IN (SELECT referral_id FROM raw_orders) AS is_ordered,
        referral_id IN (
            SELECT referral_id FROM raw_orders JOIN raw_therapies USING (order_id) WHERE start_date IS NOT NULL
        ) AS is_started,
        referral_id IN (SELECT referral_id FROM referred_claims WHERE billed_date IS NOT NULL) AS is_billed,
        (SELECT sum(paid_amount) FROM referred_claims c WHERE c.referral_id = r.referral_id) AS cash
    FROM raw_referrals r
)
SELECT
    source_id::VARCHAR AS source_id, count(*) AS referral_count, count(*) FILTER (is_accepted) AS accepted,
    count(*) FILTER (is_ordered) AS ordered, count(*) FILTER (is_started) AS started,
    count(*) FILTER (is_billed) AS billed, ifnull(sum(cash), 0) AS paid_amount,
    100 * started / referral_count AS start_rate_pct
FROM stages
GROUP BY source_id
