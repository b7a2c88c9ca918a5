WITH entries (entry_kind, id, claim, code, entry_date, amount, sign, created_at) AS (
    SELECT 'CHARGE', charge_id, claim_id, charge_type, charge_date, charge_amount, 1, created_at
    FROM raw_charges
    UNION
    SELECT 'PAYMENT', payment_id, claim_id, payment_source, posted_date, payment_amount, -1, created_at
    FROM raw_payments
    UNION
    SELECT 'ADJUSTMENT', adjustment_id, claim_id, adjustment_type, posted_date, adjustment_amount, -1, created_at
    FROM raw_adjustments
)
SELECT
    entry_kind, id::VARCHAR AS entry_id, claim::VARCHAR AS claim_id, upper(trim(code, ' ')) AS entry_code,
    entry_date, amount, (sign * ifnull(amount, 0))::DECIMAL(12, 2) AS balance_effect, created_at
FROM entries
