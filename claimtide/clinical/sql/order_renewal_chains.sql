-- Walks down from the roots; an order that is never reached hangs on a loop.
WITH RECURSIVE reached (order_id, root, steps) AS (
    SELECT order_id, order_id, 0 FROM raw_orders o ANTI JOIN raw_orders p ON p.order_id = o.previous_order_id
    UNION ALL
    SELECT o.order_id, root, steps + 1 FROM reached JOIN raw_orders o ON o.previous_order_id = reached.order_id
), chains AS (
    SELECT root, count(DISTINCT order_id) AS chain_orders, ifnull(sum(billed_amount), 0) AS chain_billed
    FROM reached LEFT JOIN {current_claims} USING (order_id)
    GROUP BY root
)
SELECT
    order_id::VARCHAR AS order_id, root::VARCHAR AS root_order_id, steps AS renewal_number,
    chain_orders, chain_billed, root IS NULL AS is_looped
FROM raw_orders LEFT JOIN reached USING (order_id) LEFT JOIN chains USING (root)
