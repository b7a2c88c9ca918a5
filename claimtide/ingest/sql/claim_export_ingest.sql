-- A date or time is well written if it survives being parsed and printed again.
WITH split AS (
    SELECT line_id, file_name, [nullif(trim(v, ' '), '') FOR v IN string_split(line_text, '|')] AS fields
    FROM claim_export_lines
    WHERE NOT starts_with(line_text, 'claim_id|')
), judged AS (
    SELECT *, CASE
        WHEN len(fields) <> 23 THEN 'FIELD_COUNT'
        WHEN fields[1] IS NULL THEN 'MISSING_KEY'
        WHEN list_bool_or([try_cast(v AS DATE)::VARCHAR IS DISTINCT FROM v OR length(v) <> 10 FOR v IN fields[5:8]])
            THEN 'BAD_DATE'
        WHEN list_bool_or([
            NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') OR ifnull(abs(try_cast(v AS DECIMAL(38, 2))) >= 1e10, true)
            FOR v IN fields[9:13] IF v IS NOT NULL
        ]) THEN 'BAD_AMOUNT'
        WHEN list_bool_or([
            try_cast(v AS TIMESTAMP)::VARCHAR IS DISTINCT FROM v OR length(v) <> 19 FOR v IN fields[22:23]
        ]) THEN 'BAD_TIMESTAMP'
    END AS reject_reason
    FROM split
)
SELECT
    line_id, file_name, reject_reason, f[1] AS claim_id, f[2] AS patient_id, f[3] AS payer_id, f[4] AS order_id,
    f[5]::DATE AS service_date, f[6]::DATE AS billed_date, f[7]::DATE AS paid_date, f[8]::DATE AS posted_date,
    f[9]::DECIMAL(12, 2) AS billed_amount, f[10]::DECIMAL(12, 2) AS allowed_amount,
    f[11]::DECIMAL(12, 2) AS paid_amount, f[12]::DECIMAL(12, 2) AS adjustment_amount,
    f[13]::DECIMAL(12, 2) AS patient_responsibility, f[14] AS claim_status_code, f[15] AS primary_icd10_code,
    f[16] AS procedure_code, f[17] AS revenue_code, f[18] AS place_of_service_code,
    f[19] AS payer_name, f[20] AS payer_type, f[21] AS plan_name,
    f[22]::TIMESTAMP AS created_at, f[23]::TIMESTAMP AS updated_at
FROM (SELECT *, if(reject_reason IS NULL, fields, NULL) AS f FROM judged)
