WITH aging AS (FROM {mart_ar_aging}), denials AS (FROM {mart_denial_summary}),
aging_results (test_name, column_name, failure_count) AS (
    SELECT 'not_null', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS('^(aging_id|payer_id|outstanding_balance)$')) FROM aging) ON *
    )
    UNION ALL
    SELECT 'unique', 'aging_id', count(*) FROM (SELECT 1 FROM aging GROUP BY aging_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values', 'ar_aging_bucket', count(*)
    FROM aging WHERE ar_aging_bucket NOT IN ('0-30', '31-60', '61-90', '90+')
    UNION ALL
    SELECT 'buckets_sum_to_total', 'payer_total_ar', count(*)
    FROM (SELECT 1 FROM aging GROUP BY payer_id HAVING abs(sum(outstanding_balance) - max(payer_total_ar)) > 0.01)
), denial_results AS (
    SELECT 'not_null', * FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS('^(denial_summary_id|payer_id|denial_reason_code|total_denied_amount)$'))
            FROM denials
        ) ON *
    )
    UNION ALL
    SELECT 'unique', 'denial_summary_id', count(*)
    FROM (SELECT 1 FROM denials GROUP BY denial_summary_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values', 'denial_category', count(*)
    FROM denials WHERE denial_category NOT IN ('CLINICAL', 'ADMINISTRATIVE', 'AUTHORIZATION', 'CODING', 'DUPLICATE')
)
SELECT *, failure_count = 0 AS passed
FROM (
    SELECT 'mart_ar_aging' AS model, * FROM aging_results
    UNION ALL
    SELECT 'mart_denial_summary', * FROM denial_results
)
