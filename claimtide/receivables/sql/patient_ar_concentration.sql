WITH accounts AS (
    SELECT patient_id AS patient, count(*) AS open_claims, sum(balance) AS owed
    FROM {current_claims}
    WHERE is_open AND patient_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    patient::VARCHAR AS patient_id, open_claims, owed AS outstanding_balance,
    row_number() OVER ranking AS account_rank,
    sum(owed) OVER ranking AS cumulative_balance,
    100 * cumulative_balance / sum(owed) OVER () AS cumulative_pct,
    5 * (cumulative_balance - owed) < 4 * sum(owed) OVER () AS in_top_80
FROM accounts
WINDOW ranking AS (ORDER BY owed DESC, patient)
