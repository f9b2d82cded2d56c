"""Ready-made runs: workflows that also write reports, and jobs over an
order warehouse export (with DuckDB reference SQL for most jobs)."""
