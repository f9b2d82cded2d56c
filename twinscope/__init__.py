"""twinscope: deployment validation for Spark warehouses.

Compares a schema of tables with its copy (clone), checks data quality and
runs stored SQL rules, with every result returned as a Spark DataFrame.

Modules:

* ``sources``   - table sets (a schema as a mapping of names to DataFrames),
                  the warehouse-export layout, a snapshot of the live
                  catalog, CSV report export.
* ``functions`` - column expressions: whole-row keys and checksums, type
                  families, size-checked joins.
* ``operators`` - inventories, schema drift, quality checks, rule evaluation,
                  KPI reconciliation, test cases, row reconciliation, mirror.
* ``plans``     - the end-to-end workflows that also write CSV reports.
* ``streaming`` - checks kept current while a table arrives as a stream.

``python -m twinscope --list`` lists the ready-made jobs; ``python -m
twinscope <job> <export-folder>`` runs one.
"""

from twinscope.sources.tableset import TableSet

__all__ = ["TableSet"]
