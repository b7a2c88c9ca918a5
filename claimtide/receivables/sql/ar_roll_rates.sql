WITH standing AS (FROM {month_end_claims}), moves AS (
    SELECT
        ifnull(november.state, 'ABSENT') AS from_state, december.state AS to_state, count(*) AS claim_count,
        ifnull(sum(november.balance) FILTER (november.is_open), 0) AS from_balance,
        ifnull(sum(december.balance) FILTER (december.is_open), 0) AS to_balance
    FROM (FROM standing WHERE snapshot_date = '2025-12-31') december
    LEFT JOIN (FROM standing WHERE snapshot_date = '2025-11-30') november USING (claim_id)
    WHERE november.is_open OR december.is_open
    GROUP BY ALL
)
SELECT *, claim_count / sum(claim_count) OVER (PARTITION BY from_state) AS roll_rate FROM moves
