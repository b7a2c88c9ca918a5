WITH columns (table_name, column_name, counts) AS (
    SELECT 'raw_claims', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_claims
    ) ON *)
    UNION ALL
    SELECT 'raw_denials', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_denials
    ) ON *)
    UNION ALL
    SELECT 'raw_patients', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_patients
    ) ON *)
)
SELECT
    table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[2] - counts[3] AS blank_count, 100 * null_count / nullif(row_count, 0) AS null_pct, null_count = 0 AS passed
FROM columns
