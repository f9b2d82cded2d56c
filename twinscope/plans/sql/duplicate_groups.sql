-- Each group of fully identical order_lines rows with its number of copies.
SELECT order_id, line_no, sku, quantity, unit_price, line_amount, updated_at, count(*)::BIGINT AS copies
FROM order_lines
GROUP BY ALL
HAVING count(*) > 1;
