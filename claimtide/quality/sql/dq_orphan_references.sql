WITH children (child_table, child_column, parent_table, ids) AS (
    SELECT 'raw_denials', 'claim_id', 'raw_claims', list(claim_id) FROM raw_denials
    UNION ALL SELECT 'raw_charges', 'claim_id', 'raw_claims', list(claim_id) FROM raw_charges
    UNION ALL SELECT 'raw_payments', 'claim_id', 'raw_claims', list(claim_id) FROM raw_payments
    UNION ALL SELECT 'raw_adjustments', 'claim_id', 'raw_claims', list(claim_id) FROM raw_adjustments
    UNION ALL SELECT 'raw_claims', 'patient_id', 'raw_patients', list(patient_id) FROM raw_claims
    UNION ALL SELECT 'raw_therapies', 'patient_id', 'raw_patients', list(patient_id) FROM raw_therapies
    UNION ALL SELECT 'raw_claims', 'order_id', 'raw_orders', list(order_id) FROM raw_claims
    UNION ALL SELECT 'raw_therapies', 'order_id', 'raw_orders', list(order_id) FROM raw_therapies
    UNION ALL SELECT 'raw_orders', 'referral_id', 'raw_referrals', list(referral_id) FROM raw_orders
), parents (parent_table, id) AS (
    SELECT 'raw_claims', claim_id FROM raw_claims
    UNION SELECT 'raw_patients', patient_id FROM raw_patients
    UNION SELECT 'raw_orders', order_id FROM raw_orders
    UNION SELECT 'raw_referrals', referral_id FROM raw_referrals
), unmatched AS (
    FROM (SELECT child_table, parent_table, unnest(ids) AS id FROM children) ANTI JOIN parents USING (parent_table, id)
)
SELECT
    c.child_table, child_column, c.parent_table, ifnull(len(ids), 0) AS row_count,
    count(u.child_table) - count(id) AS null_rows, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_ids
FROM children c LEFT JOIN unmatched u ON u.child_table = c.child_table AND u.parent_table = c.parent_table
GROUP BY ALL
