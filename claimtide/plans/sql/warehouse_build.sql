SELECT * FROM {revenue_cycle_build}
UNION ALL SELECT 'staging', 'stg_charges', count(*), sum(charge_amount) FROM (SELECT DISTINCT * FROM raw_charges)
UNION ALL SELECT 'staging', 'stg_payments', count(*), sum(payment_amount) FROM (SELECT DISTINCT * FROM raw_payments)
UNION ALL
SELECT 'staging', 'stg_adjustments', count(*), sum(adjustment_amount) FROM (SELECT DISTINCT * FROM raw_adjustments)
UNION ALL SELECT 'staging', 'stg_referrals', count(*), NULL FROM raw_referrals
UNION ALL SELECT 'staging', 'stg_orders', count(*), NULL FROM raw_orders
UNION ALL SELECT 'staging', 'stg_therapies', count(*), NULL FROM raw_therapies
UNION ALL SELECT 'mart_rcm', 'mart_cash_collections', count(*), sum(cash_posted) FROM {mart_cash_collections}
UNION ALL SELECT 'mart_clinical', 'mart_patient_census', count(*), NULL FROM {mart_patient_census}
UNION ALL SELECT 'mart_clinical', 'mart_referral_to_start', count(*), NULL FROM {mart_referral_to_start}
UNION ALL SELECT 'mart_clinical', 'mart_therapy_days', count(*), NULL FROM {mart_therapy_days}
