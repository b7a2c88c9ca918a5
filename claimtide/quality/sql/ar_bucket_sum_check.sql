WITH sums (model, payer_id, sum_of_buckets, reported_total) AS (
    SELECT 'mart_ar_aging', payer_id, sum(outstanding_balance), max(payer_total_ar) FROM {mart_ar_aging} GROUP BY ALL
    UNION ALL
    SELECT 'ar_aging_pivot', payer_id::VARCHAR, ifnull(sum(balance) FILTER (age >= 0), 0), sum(balance)
    FROM {current_claims} WHERE balance > 0.01 GROUP BY ALL
)
SELECT
    *, abs(reported_total - sum_of_buckets) AS variance, variance > 0.01 AS is_failure,
    count(*) FILTER (is_failure) OVER (PARTITION BY model) AS failure_count
FROM sums
