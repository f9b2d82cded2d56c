"""Column expressions shared by the checks.

rows (whole-row grouping keys, null masks, order-free checksums), types
(type families of declared type text).
"""
