"""Checks kept current while a table arrives as a stream: quality (row count
and duplicate groups), kpis (stored KPIs), keys (keys on one side only), and
landing (micro-batch outputs written exactly once)."""
