-- Rows, duplicate groups and surplus copies of order_data per load date.
SELECT CAST(loaded_at AS DATE) AS load_date,
       sum(n)::BIGINT AS rows,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_groups,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS extra_copies
FROM (SELECT *, count(*) AS n FROM order_data GROUP BY ALL)
GROUP BY CAST(loaded_at AS DATE);
