SELECT
    c.claim_id::VARCHAR AS claim_id, payer_id::VARCHAR AS payer_id, c.order_id::VARCHAR AS order_id,
    CASE
        WHEN o.order_id IS NULL THEN 'NO_ORDER'
        WHEN auth_start_date IS NULL AND auth_end_date IS NULL THEN 'NO_APPROVAL'
        WHEN service_date < auth_start_date THEN 'TOO_EARLY'
        WHEN service_date > auth_end_date THEN 'EXPIRED'
    END AS gap_reason,
    CASE gap_reason
        WHEN 'TOO_EARLY' THEN auth_start_date - service_date
        WHEN 'EXPIRED' THEN service_date - auth_end_date
    END::INT AS days_outside,
    billed_amount,
    EXISTS (FROM {denial_rows} d WHERE d.claim_id = c.claim_id AND denial_category = 'AUTHORIZATION')
        AS denied_for_authorization
FROM {current_claims} c LEFT JOIN raw_orders o ON o.order_id = c.order_id
WHERE service_date IS NOT NULL AND NOT is_void AND gap_reason IS NOT NULL
