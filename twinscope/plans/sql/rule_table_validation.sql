-- Missing statements, repeated rows and reused ids of both rule tables.
WITH tc AS (
    SELECT DISTINCT test_case_id AS rule_id, 'missing statement' AS problem FROM test_cases
    WHERE sql_code IS NULL OR regexp_replace(sql_code, '\s', '', 'g') = ''
    UNION
    SELECT test_case_id, 'repeated row' FROM (SELECT *, count(*) AS n FROM test_cases GROUP BY ALL) WHERE n > 1
    UNION
    SELECT test_case_id, 'id reused' FROM (SELECT DISTINCT * FROM test_cases)
    GROUP BY test_case_id HAVING count(*) > 1
),
k AS (
    SELECT DISTINCT kpi_id AS rule_id, 'missing statement' AS problem FROM order_kpis
    WHERE kpi_value IS NULL OR regexp_replace(kpi_value, '\s', '', 'g') = ''
    UNION
    SELECT kpi_id, 'repeated row' FROM (SELECT *, count(*) AS n FROM order_kpis GROUP BY ALL) WHERE n > 1
    UNION
    SELECT kpi_id, 'id reused' FROM (SELECT DISTINCT * FROM order_kpis)
    GROUP BY kpi_id HAVING count(*) > 1
)
SELECT 'test_cases' AS rule_table, rule_id, problem FROM tc
UNION
SELECT 'order_kpis', rule_id, problem FROM k;
