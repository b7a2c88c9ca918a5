-- Every keyed denial row, cleaned, with numeric ids.
SELECT
    *,
    appeal_status IS NOT DISTINCT FROM 'OVERTURNED' AS is_recovered,
    (appeal_status NOT IN ('UPHELD', 'OVERTURNED') AND resolved_date IS NULL) IS TRUE AS is_open
FROM (
    SELECT
        COLUMNS('_(id|date|amount|at)$'),
        upper(trim(COLUMNS('_(code|category|status)$'), ' ')),
        trim(COLUMNS('_description$'), ' ')
    FROM raw_denials
)
WHERE denial_id IS NOT NULL
