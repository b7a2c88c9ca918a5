-- Each payment once, with a null amount read as zero.
SELECT DISTINCT
    payment_id, claim_id, payer_id, paid_date, posted_date, created_at,
    upper(trim(payment_source, ' ')) AS payment_source,
    ifnull(payment_amount, 0) AS amount
FROM raw_payments
