WITH feeds (table_name, column_name, dates) AS (
    SELECT 'raw_claims', 'updated_at', list(updated_at::DATE) FROM raw_claims
    UNION ALL SELECT 'raw_denials', 'created_at', list(created_at::DATE) FROM raw_denials
    UNION ALL SELECT 'raw_charges', 'created_at', list(created_at::DATE) FROM raw_charges
    UNION ALL SELECT 'raw_payments', 'created_at', list(created_at::DATE) FROM raw_payments
    UNION ALL SELECT 'raw_adjustments', 'created_at', list(created_at::DATE) FROM raw_adjustments
    UNION ALL SELECT 'raw_patients', 'updated_at', list(updated_at::DATE) FROM raw_patients
    UNION ALL SELECT 'raw_referrals', 'received_at', list(received_at::DATE) FROM raw_referrals
    UNION ALL SELECT 'raw_orders', 'order_date', list(order_date) FROM raw_orders
    UNION ALL SELECT 'raw_therapies', 'start_date', list(start_date) FROM raw_therapies
)
SELECT
    table_name, column_name, ifnull(len(dates), 0) AS row_count,
    ifnull(len([d FOR d IN dates IF d > '2025-12-31']), 0) AS future_rows,
    list_max([d FOR d IN dates IF d <= '2025-12-31']) AS newest_date,
    (DATE '2025-12-31' - newest_date)::INT AS days_behind, (days_behind <= 3) IS TRUE AS is_fresh
FROM feeds
