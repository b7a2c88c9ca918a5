-- Every keyed claim version once, cleaned, with numeric ids.
SELECT DISTINCT
    COLUMNS('_(id|date|amount|responsibility|at|seq)$'),
    upper(trim(COLUMNS('_(code|type)$'), ' ')),
    trim(COLUMNS('_name$'), ' '),
    ifnull(billed_amount, 0) - (ifnull(paid_amount, 0) + ifnull(adjustment_amount, 0)) AS balance
FROM raw_claims
WHERE claim_id IS NOT NULL
