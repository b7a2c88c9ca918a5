WITH claims AS (
    SELECT *, billed_date BETWEEN '2025-10-03' AND '2025-12-31' AS recent
    FROM {current_claims}
    WHERE payer_id IS NOT NULL
), payers AS (
    SELECT
        payer_id AS payer, count(DISTINCT payer_name) AS names_used, count(DISTINCT payer_type) AS types_used,
        count(*) AS claim_count, count(*) FILTER (recent) AS recent_claims
    FROM claims
    GROUP BY ALL
)
SELECT
    payer::VARCHAR AS payer_id,
    (
        SELECT c.payer_name FROM claims c WHERE c.payer_id = payer AND c.payer_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) FILTER (recent) DESC, count(*) DESC, 1 LIMIT 1
    ) AS payer_name,
    (
        SELECT c.payer_type FROM claims c WHERE c.payer_id = payer AND c.payer_type IS NOT NULL
        GROUP BY 1 ORDER BY count(*) FILTER (recent) DESC, count(*) DESC, 1 LIMIT 1
    ) AS payer_type,
    * EXCLUDE (payer)
FROM payers
