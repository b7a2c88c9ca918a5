-- Goes through the receipts twice, one at a time, carrying along the claims and receipts already paired.
WITH RECURSIVE receipts AS (FROM {distinct_payments} WHERE payment_source = 'PAYER' AND amount > 0),
options AS MATERIALIZED (
    SELECT
        dense_rank() OVER (PARTITION BY r.payer_id, amount ORDER BY pass, r.posted_date, payment_id) AS step,
        r.payer_id, amount, payment_id, c.claim_id, billed_date
    FROM (SELECT *, unnest([1, 2]) AS pass FROM receipts WHERE claim_id IS NULL) r
    JOIN (FROM {current_claims} ANTI JOIN receipts USING (claim_id) WHERE NOT is_void) c
        ON c.payer_id = r.payer_id AND allowed_amount - ifnull(patient_responsibility, 0) = amount
    WHERE billed_date <= r.posted_date AND (pass = 2 OR c.posted_date = r.posted_date)
), steps AS MATERIALIZED (
    SELECT payer_id, amount, step, payment_id, list(claim_id ORDER BY billed_date, claim_id) AS claims
    FROM options GROUP BY ALL
), walk (payer_id, amount, step, payment_id, waiting, taken, served) AS (
    SELECT payer_id, amount, step, payment_id, claims, claims[:1], [payment_id] FROM steps WHERE step = 1
    UNION ALL
    SELECT
        s.payer_id, s.amount, s.step, s.payment_id,
        [id FOR id IN claims IF NOT list_contains(taken, id) AND NOT list_contains(served, s.payment_id)] AS free,
        taken || free[:1], if(len(free) > 0, served || [s.payment_id], served)
    FROM walk w JOIN steps s ON s.payer_id = w.payer_id AND s.amount = w.amount AND s.step = w.step + 1
)
SELECT
    r.payment_id::VARCHAR AS payment_id, r.payer_id::VARCHAR AS payer_id, r.posted_date, r.amount AS payment_amount,
    ifnull(len(waiting), 0) AS candidate_count, c.claim_id::VARCHAR AS suggested_claim_id,
    CASE
        WHEN paid_amount >= r.amount THEN 'ALREADY_COUNTED' WHEN c.claim_id IS NOT NULL THEN 'STILL_OWED'
    END AS match_kind
FROM receipts r
LEFT JOIN (FROM walk WHERE len(waiting) > 0) w ON w.payment_id = r.payment_id
LEFT JOIN {current_claims} c ON c.claim_id = waiting[1]
WHERE r.claim_id IS NULL
