-- Each claim as it stood at each of the last 24 month ends, with its bucket if it was open.
WITH standing AS (
    SELECT DISTINCT ON (snapshot_date, claim_id) *, ifnull(paid_date, snapshot_date) - billed_date AS age
    FROM (SELECT last_day(DATE '2024-01-01' + to_months(n::INT)) AS snapshot_date FROM range(24) months(n))
    JOIN {dated_claim_versions} ON updated_at::DATE <= snapshot_date
    ORDER BY snapshot_date, claim_id, updated_at DESC
)
SELECT snapshot_date, claim_id, payer_id, payer_type, paid_amount, is_open, balance, CASE
    WHEN NOT is_open THEN 'CLOSED'
    WHEN age IS NULL OR age < 0 OR age > 90 THEN '90+'
    WHEN age > 60 THEN '61-90'
    WHEN age > 30 THEN '31-60'
    ELSE '0-30'
END AS state
FROM standing
