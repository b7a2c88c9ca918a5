SELECT
    payer_name,
    ifnull(sum(balance) FILTER (age >= 0 AND age <= 30), 0) AS bucket_0_30,
    ifnull(sum(balance) FILTER (age > 30 AND age <= 60), 0) AS bucket_31_60,
    ifnull(sum(balance) FILTER (age > 60 AND age <= 90), 0) AS bucket_61_90,
    ifnull(sum(balance) FILTER (age > 90), 0) AS bucket_90_plus,
    sum(balance) AS total_ar
FROM {current_claims}
WHERE balance > 0.01
GROUP BY ALL
