-- Distinct non-NULL test categories exactly as stored.
SELECT DISTINCT table_name FROM test_cases WHERE table_name IS NOT NULL;
