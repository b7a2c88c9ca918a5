WITH periods AS (FROM {claim_status_history}), snapshots AS (FROM {ar_month_end_snapshots}),
months AS (FROM {denial_months_refresh}),
period_results (test_name, column_name, failure_count) AS (
    SELECT 'not_null', 'claim_status_code', count(*) - count(claim_status_code) FROM periods
    UNION ALL SELECT 'not_null', 'opening_balance', count(*) - count(opening_balance) FROM periods
    UNION ALL
    SELECT 'unique', '*', count(*) FROM (SELECT 1 FROM periods GROUP BY claim_id, period_number HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values', 'claim_status_code', count(*) FROM periods
    WHERE claim_status_code
        NOT IN ('DRAFT', 'SUBMITTED', 'DENIED', 'APPEALED', 'BALANCE_DUE', 'PAID', 'WRITTEN_OFF', 'VOID')
    UNION ALL
    SELECT 'matches_current', 'claim_status_code', count(*) FROM (
        SELECT claim_id, claim_status_code FROM {stg_claims}
        EXCEPT SELECT claim_id, claim_status_code FROM periods WHERE is_current
    )
), snapshot_results AS (
    SELECT 'not_null', 'payer_id', count(*) - count(payer_id) FROM snapshots
    UNION ALL SELECT 'not_null', 'outstanding_balance', count(*) - count(outstanding_balance) FROM snapshots
    UNION ALL
    SELECT 'unique', '*', count(*)
    FROM (SELECT 1 FROM snapshots GROUP BY snapshot_date, payer_id, ar_aging_bucket HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values', 'ar_aging_bucket', count(*)
    FROM snapshots WHERE ar_aging_bucket NOT IN ('0-30', '31-60', '61-90', '90+')
    UNION ALL
    SELECT 'matches_current', 'outstanding_balance', count(*)
    FROM (
        SELECT payer_id, sum(outstanding_balance) AS amount FROM snapshots WHERE snapshot_date = '2025-12-31' GROUP BY 1
    ) a
    FULL JOIN (SELECT payer_id, sum(outstanding_balance) AS amount FROM {mart_ar_aging} GROUP BY 1) b
        ON a.payer_id IS NOT DISTINCT FROM b.payer_id
    WHERE abs(ifnull(a.amount, 0) - ifnull(b.amount, 0)) > 0.01
), month_results AS (
    SELECT 'not_null', 'payer_id', count(*) - count(payer_id) FROM months
    UNION ALL SELECT 'not_null', 'denied_amount', count(*) - count(denied_amount) FROM months
    UNION ALL
    SELECT 'unique', '*', count(*)
    FROM (SELECT 1 FROM months GROUP BY denial_month, payer_id, denial_category HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values', 'denial_category', count(*)
    FROM months WHERE denial_category NOT IN ('CLINICAL', 'ADMINISTRATIVE', 'AUTHORIZATION', 'CODING', 'DUPLICATE')
    UNION ALL
    SELECT 'matches_current', 'denied_amount', count(*)
    FROM (SELECT denial_month, sum(denied_amount) AS amount FROM months GROUP BY 1) a
    FULL JOIN (
        SELECT date_trunc('month', denial_date)::DATE AS denial_month, sum(denied_amount) AS amount
        FROM {denial_rows} WHERE denial_date IS NOT NULL GROUP BY 1
    ) b USING (denial_month)
    WHERE abs(ifnull(a.amount, 0) - ifnull(b.amount, 0)) > 0.01
)
SELECT *, failure_count = 0 AS passed
FROM (
    SELECT 'claim_status_history' AS model, * FROM period_results
    UNION ALL SELECT 'ar_month_end_snapshots', * FROM snapshot_results
    UNION ALL SELECT 'denial_months_refresh', * FROM month_results
)
