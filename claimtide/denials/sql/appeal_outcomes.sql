SELECT
    payer_id::VARCHAR AS payer_id, category AS denial_category, count(*) AS denial_rows,
    count(*) FILTER (status = 'PENDING') AS pending,
    count(*) FILTER (status = 'UPHELD') AS upheld,
    count(*) FILTER (status = 'OVERTURNED') AS overturned,
    100 * (pending + upheld + overturned) / denial_rows AS appeal_rate_pct,
    100 * overturned / nullif(upheld + overturned, 0) AS overturn_rate_pct,
    ifnull(sum(appeal_amount), 0) AS appeal_amount, ifnull(sum(recovered_amount), 0) AS recovered_amount,
    mean(appeal_date - denial_date) FILTER (appeal_date >= denial_date) AS avg_days_to_appeal,
    mean(resolved_date - appeal_date) FILTER (resolved_date >= appeal_date) AS avg_days_to_decision
FROM (
    SELECT DISTINCT *, upper(trim(denial_category, ' ')) AS category, upper(trim(appeal_status, ' ')) AS status
    FROM raw_denials
    WHERE denial_id IS NOT NULL
)
GROUP BY payer_id, category
