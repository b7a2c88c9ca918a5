WITH merged AS (
    SELECT
        denial_id, denial_category, min(denial_date) AS opened_on, ifnull(max(denied_amount), 0) AS amount,
        CASE WHEN max(resolved_date) < opened_on THEN opened_on ELSE max(resolved_date) END AS closed_on
    FROM {denial_rows}
    WHERE denial_date <= '2025-12-31'
    GROUP BY denial_id, denial_category
), calendar AS (
    SELECT
        denial_category AS category,
        unnest(generate_series(min(opened_on), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM merged
    GROUP BY denial_category
)
SELECT
    denial_category, backlog_date,
    count(*) FILTER (opened_on = backlog_date) AS opened,
    count(*) FILTER (closed_on = backlog_date) AS resolved,
    count(*) FILTER (closed_on IS NULL OR closed_on > backlog_date) AS backlog,
    ifnull(sum(amount) FILTER (closed_on IS NULL OR closed_on > backlog_date), 0) AS backlog_amount
FROM calendar JOIN merged ON denial_category IS NOT DISTINCT FROM category AND opened_on <= backlog_date
GROUP BY ALL
