-- Test cases of category ORDER_LINES with the chosen abbreviations.
SELECT test_case_id, test_abbreviation, table_name, test_description, sql_code, expected_result
FROM test_cases
WHERE table_name = 'ORDER_LINES'
  AND test_abbreviation IN ('ORD_ID_NOT_NULL', 'ORPHAN_LINES', 'DROP_ATTEMPT', 'TOP_STATUS');
