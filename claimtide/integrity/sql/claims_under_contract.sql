-- Each current claim with the contract in force on its service date, if there is one.
SELECT DISTINCT ON (claim_id) c.*, contract_id, filing_days
FROM {current_claims} c
LEFT JOIN payer_contracts k
    ON k.payer_id = c.payer_id AND service_date >= effective_from AND (service_date > effective_to) IS NOT TRUE
ORDER BY claim_id, effective_from DESC, contract_id DESC
