-- Each claim is listed under every non-empty subset of its four values; the bits of "shown" pick the subset.
WITH billed AS (
    SELECT *, count(*) OVER () AS all_claims, count(*) FILTER (denied) OVER () AS all_denied FROM {billed_claims}
), listed AS (
    SELECT
        denied, all_claims, all_denied, shown,
        [
            if(shown & 1 > 0, payer_id::VARCHAR, NULL), if(shown & 2 > 0, procedure_code, NULL),
            if(shown & 4 > 0, primary_icd10_code, NULL), if(shown & 8 > 0, place_of_service_code, NULL)
        ] AS given
    FROM (SELECT *, unnest(range(1, 16)) AS shown FROM billed)
)
SELECT
    given[1] AS payer_id, given[2] AS procedure_code, given[3] AS primary_diagnosis_code,
    given[4] AS place_of_service_code, count(*) AS claim_count, count(*) FILTER (denied) AS denied_claims,
    denied_claims / claim_count AS denial_rate, denial_rate * all_claims / all_denied AS lift
FROM listed
WHERE list_count(given) = bit_count(shown)
GROUP BY given, all_claims, all_denied
HAVING claim_count >= 20 AND denied_claims > 0 AND 2 * denied_claims * all_claims >= 3 * claim_count * all_denied
