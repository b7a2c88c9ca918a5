WITH placed AS (
    SELECT created_at::DATE - unnest(range(7))::INT AS period_start, denial_category, denied_amount
    FROM (SELECT DISTINCT * FROM raw_denials)
    WHERE denial_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    period_start, period_start + 6 AS period_end, upper(trim(denial_category, ' ')) AS denial_category,
    count(*) AS denial_rows, ifnull(sum(denied_amount), 0) AS denied_amount
FROM placed
GROUP BY ALL
