WITH valued AS (
    SELECT
        c.claim_id, c.payer_id, contract_id, allowed_amount, charge_id,
        [
            entry.unit_price FOR entry IN prices
            IF upper(trim(entry.procedure_code, ' ')) = upper(trim(h.procedure_code, ' '))
                AND entry.unit_price IS NOT NULL
        ][-1]::DECIMAL(24, 2) * quantity * if(charge_amount < 0, -1, 1) AS worth
    FROM {claims_under_contract} c
    LEFT JOIN (SELECT contract_id, prices FROM payer_contracts) USING (contract_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_charges) h ON h.claim_id = c.claim_id
    WHERE allowed_amount IS NOT NULL AND NOT is_void
), totalled AS (
    SELECT
        claim_id::VARCHAR AS claim_id, payer_id::VARCHAR AS payer_id, contract_id::VARCHAR AS contract_id,
        allowed_amount, count(charge_id) AS charge_lines, count(charge_id) - count(worth) AS unpriced_lines,
        CASE WHEN count(charge_id) = count(worth) THEN sum(worth) END AS contract_amount
    FROM valued
    GROUP BY ALL
)
SELECT *, allowed_amount - contract_amount AS variance, CASE
    WHEN contract_id IS NULL THEN 'NO_CONTRACT'
    WHEN contract_amount IS NULL THEN 'UNPRICED'
    WHEN 10 * variance > abs(contract_amount) THEN 'OVER'
    WHEN -10 * variance > abs(contract_amount) THEN 'UNDER'
    ELSE 'OK'
END AS finding
FROM totalled
