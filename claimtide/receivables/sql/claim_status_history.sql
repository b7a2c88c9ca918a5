-- Within a run of one status, a version's place among all versions and among that status's differ by a constant.
WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY claim_id ORDER BY updated_at)
            - row_number() OVER (PARTITION BY claim_id, claim_status_code ORDER BY updated_at) AS run
    FROM {dated_claim_versions}
), periods AS (
    SELECT
        claim_id, claim_status_code, run,
        min(updated_at) AS valid_from, count(*) AS version_count, arg_min(balance, updated_at) AS opening_balance
    FROM runs
    GROUP BY ALL
)
SELECT
    claim_id::VARCHAR AS claim_id, (row_number() OVER history)::INT AS period_number, claim_status_code,
    valid_from, lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current,
    version_count, opening_balance
FROM periods
WINDOW history AS (PARTITION BY claim_id ORDER BY valid_from)
