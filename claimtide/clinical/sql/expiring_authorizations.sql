SELECT
    o.order_id::VARCHAR AS order_id, o.patient_id::VARCHAR AS patient_id,
    upper(trim(o.service_line, ' ')) AS service_line, auth_end_date,
    (auth_end_date - DATE '2025-12-31')::INT AS days_left, count(*) AS running_therapies
FROM raw_orders o JOIN raw_therapies t ON t.order_id = o.order_id
WHERE upper(trim(order_status, ' ')) = 'ACTIVE' AND auth_end_date <= '2026-01-14'
    AND start_date <= '2025-12-31' AND (end_date <= '2025-12-31') IS NOT TRUE
    AND NOT EXISTS (
        FROM raw_orders renewal
        WHERE renewal.previous_order_id = o.order_id AND renewal.order_id <> o.order_id
            AND upper(trim(renewal.order_status, ' ')) IS DISTINCT FROM 'CANCELLED'
    )
GROUP BY ALL
