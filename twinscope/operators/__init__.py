"""The checks themselves, each from DataFrames to a DataFrame.

inventory (tables and columns of a catalog snapshot or of table sets), drift
(table, column and type differences between a schema and its clone), quality
(row counts, duplicate rows, scores), rules (running stored SQL), kpis and
assertions (stored KPIs and test cases), reconcile (row, key, value and daily
reconciliation, table counts, profiles), mirror (copying and refreshing a
schema), batches and history (rows and KPIs per deployment batch), states
(both sides at a chosen time), drilldown (slices that explain a difference),
sketches (distributions and renamed columns), quarantine (rows behind failing
tests).
"""
