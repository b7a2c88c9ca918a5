WITH arrivals AS (
    SELECT claim_id, load_seq, load_date, updated_at, ifnull(updated_at, 'infinity') AS saved, count(*) AS copies
    FROM raw_claims
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT max(saved) FROM arrivals e WHERE e.claim_id = a.claim_id AND e.load_seq < a.load_seq) AS newest
    FROM arrivals a
)
SELECT
    load_date, sum(copies)::BIGINT AS row_count, row_count - count(*) AS repeated_rows,
    count(*) - count(claim_id) AS null_key_rows, count(claim_id) FILTER (newest IS NULL) AS new_claims,
    count(*) FILTER (newest <= saved) AS applied_updates, count(*) FILTER (newest > saved) AS stale_rows,
    max(load_date - updated_at::DATE)::INT AS max_delay_days
FROM compared
GROUP BY load_date
