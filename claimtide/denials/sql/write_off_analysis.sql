WITH traced AS (
    SELECT DISTINCT ON (adjustment_id)
        a.claim_id, posted_date, adjustment_amount, upper(trim(adjustment_type, ' ')) AS kind,
        denial_id, denial_category
    FROM raw_adjustments a LEFT JOIN {denial_rows} d ON d.claim_id = a.claim_id AND denial_date <= posted_date
    ORDER BY adjustment_id, denial_date DESC, denial_id DESC, denial_category NULLS LAST
)
SELECT
    date_trunc('month', posted_date)::DATE AS posted_month, kind AS adjustment_type,
    denial_id IS NOT NULL AS after_denial, denial_category,
    count(*) AS adjustment_count, count(DISTINCT claim_id) AS claim_count,
    ifnull(sum(adjustment_amount), 0) AS written_off
FROM traced
WHERE posted_date IS NOT NULL AND kind IN ('DENIAL_WRITE_OFF', 'BAD_DEBT', 'SMALL_BALANCE')
GROUP BY ALL
