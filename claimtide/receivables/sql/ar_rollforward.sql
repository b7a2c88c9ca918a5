WITH months AS (
    SELECT
        payer_id::VARCHAR AS payer_id, date_trunc('month', entry_date)::DATE AS ledger_month,
        ifnull(sum(amount) FILTER (entry_kind = 'CHARGE'), 0) AS charges,
        ifnull(sum(amount) FILTER (entry_kind = 'PAYMENT'), 0) AS payments,
        ifnull(sum(amount) FILTER (entry_kind = 'ADJUSTMENT'), 0) AS adjustments,
        sum(balance_effect) AS movement
    FROM {stg_billing_ledger} e LEFT JOIN {current_claims} c ON e.claim_id = c.claim_id::VARCHAR
    WHERE entry_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    payer_id, ledger_month, sum(movement) OVER so_far - movement AS opening_balance,
    charges, payments, adjustments, sum(movement) OVER so_far AS closing_balance
FROM months
WINDOW so_far AS (PARTITION BY payer_id ORDER BY ledger_month)
