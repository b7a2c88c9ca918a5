SELECT
    COLUMNS('_id$')::VARCHAR,
    COLUMNS('_date$'),
    denial_reason_code, denial_reason_description, denial_category, appeal_status,
    COLUMNS('_amount$'),
    is_recovered, is_open, created_at
FROM {denial_rows}
