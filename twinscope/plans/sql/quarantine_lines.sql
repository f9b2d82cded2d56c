-- Every order line once for each line test that it breaks.
WITH l AS (SELECT *, count(*) OVER (PARTITION BY order_id, line_no) AS alike FROM order_lines),
found AS (
    SELECT *, 'ORPHAN_LINES' AS test_case FROM l WHERE NOT EXISTS (FROM order_data o WHERE o.order_id = l.order_id)
    UNION ALL
    SELECT *, 'LINE_KEY_UNIQUE' FROM l WHERE alike > 1
    UNION ALL
    SELECT *, 'LINE_AMOUNT' FROM l WHERE line_amount <> quantity * unit_price
    UNION ALL
    SELECT *, 'SKU_PRESENT' FROM l WHERE sku IS NULL
)
SELECT order_id, line_no, sku, quantity, unit_price, line_amount, test_case FROM found;
