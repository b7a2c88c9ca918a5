-- Current claims with a balance, each with its bucket and what its denials say.
SELECT
    c.*,
    CASE WHEN age < 0 THEN 4 WHEN age <= 30 THEN 1 WHEN age <= 60 THEN 2 WHEN age <= 90 THEN 3 ELSE 4 END AS place,
    ['0-30', '31-60', '61-90', '90+'][place] AS bucket,
    history.*
FROM {current_claims} c, LATERAL (
    SELECT count(*) AS denials, count(*) FILTER (d.is_open) > 0 AS disputed, max(d.denial_date) AS last_denied
    FROM {denial_rows} d
    WHERE d.claim_id = c.claim_id
) history
WHERE balance > 0.01
