SELECT
    d.denial_reason_code, r.denial_reason_code IS NOT NULL AS is_listed,
    r.description AS standard_description, r.denial_category AS standard_category,
    count(DISTINCT denial_id) AS denial_count, ifnull(sum(denied_amount), 0) AS denied_amount,
    count(DISTINCT denial_id) FILTER (d.denial_category <> r.denial_category) AS category_mismatches
FROM {denial_rows} d LEFT JOIN denial_reasons r ON r.denial_reason_code = d.denial_reason_code
GROUP BY ALL
