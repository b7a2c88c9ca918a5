-- Every payment is held against every charge of its claim; they exchange the overlap of their running sums.
WITH charges AS (
    SELECT
        claim_id, charge_id, charge_amount AS amount,
        sum(charge_amount) OVER (PARTITION BY claim_id ORDER BY charge_date NULLS LAST, charge_id) AS through
    FROM (SELECT DISTINCT * FROM raw_charges WHERE charge_amount > 0)
), payments AS (
    SELECT
        claim_id, payment_id, amount,
        sum(amount) OVER (PARTITION BY claim_id ORDER BY posted_date NULLS LAST, payment_id) AS through
    FROM {distinct_payments}
    WHERE amount > 0 AND claim_id IS NOT NULL
), applied AS (
    SELECT
        claim_id, payment_id, charge_id,
        least(p.through, c.through) - greatest(p.through - p.amount, c.through - c.amount) AS share
    FROM payments p JOIN charges c USING (claim_id)
    WHERE share > 0
), left_over AS (
    SELECT p.claim_id, payment_id, NULL AS charge_id, amount - ifnull(sum(share), 0) AS rest
    FROM payments p LEFT JOIN applied USING (payment_id)
    GROUP BY p.claim_id, payment_id, amount
    HAVING rest > 0
)
SELECT COLUMNS('_id$')::VARCHAR, share::DECIMAL(12, 2) AS allocated_amount FROM (FROM applied UNION ALL FROM left_over)
