WITH events AS (
    SELECT DISTINCT
        claim_id, denial_date, denial_reason_code,
        dense_rank() OVER (PARTITION BY claim_id ORDER BY denial_date, denial_id, denial_reason_code NULLS FIRST) AS n
    FROM {denial_rows}
    WHERE denial_date IS NOT NULL
)
SELECT
    a.denial_reason_code AS previous_reason_code, b.denial_reason_code AS next_reason_code,
    count(*) AS step_count, count(DISTINCT a.claim_id) AS claim_count,
    mean(b.denial_date - a.denial_date) AS avg_days_between,
    count(*) / sum(count(*)) OVER (PARTITION BY a.denial_reason_code) AS share_of_previous
FROM events a JOIN events b ON b.claim_id = a.claim_id AND b.n = a.n + 1
GROUP BY a.denial_reason_code, b.denial_reason_code
