-- Order counts and revenue on both sides, by each dimension and each pair of dimensions.
WITH u AS (
    SELECT region_code, currency, status, loaded_at::DATE AS load_date, 1 AS s, 0 AS c, amount AS sa, NULL::DECIMAL(18, 2) AS ca
    FROM order_data
    UNION ALL
    SELECT region_code, currency, status, loaded_at::DATE, 0, 1, NULL, round(amount::VARCHAR::DECIMAL(38, 10), 2)::DECIMAL(18, 2)
    FROM order_data_clone
),
g AS (
    SELECT concat_ws(', ',
               CASE WHEN grouping(region_code) = 0 THEN 'region_code' END, CASE WHEN grouping(currency) = 0 THEN 'currency' END,
               CASE WHEN grouping(status) = 0 THEN 'status' END, CASE WHEN grouping(load_date) = 0 THEN 'load_date' END) AS dimensions,
           region_code, currency, status, load_date,
           sum(s)::BIGINT AS source_orders, sum(c)::BIGINT AS clone_orders,
           coalesce(sum(sa), 0)::DECIMAL(38, 2) AS source_revenue, coalesce(sum(ca), 0)::DECIMAL(38, 2) AS clone_revenue
    FROM u
    GROUP BY GROUPING SETS (
        (region_code), (currency), (status), (load_date), (region_code, currency), (region_code, status),
        (region_code, load_date), (currency, status), (currency, load_date), (status, load_date))
)
SELECT *, (source_revenue - clone_revenue)::DECIMAL(38, 2) AS difference,
       rank() OVER (PARTITION BY dimensions ORDER BY abs(source_revenue - clone_revenue) DESC)::BIGINT AS difference_rank
FROM g;
