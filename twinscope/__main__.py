"""Validate two schemas of a catalog, or run one job over a warehouse export.

    python -m twinscope --source <schema> --clone <schema> [--database <name>] [--csv <folder>]
    python -m twinscope <job> <export-folder> [--csv <folder>] [--show <rows>]
    spark-submit twinscope/__main__.py ...

With two schemas, all validations run (schema drift, KPIs, stored tests, data
quality) and their verdicts are shown; ``--csv`` also writes each full report.
The exit status is 1 if a validation fails, so a deployment can depend on it.

``<job>`` is the name of a function in ``twinscope.plans.jobs`` (for example
``schema_drift``, ``kpi_reconciliation``, ``data_quality_run``); ``--list``
prints them. The result is shown, and written as a CSV report when ``--csv``
names a folder. The session's ``spark.checkpoint.dir`` must name a folder the
cluster shares.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from twinscope.plans import jobs, workflows


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="twinscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("folder", nargs="?", help="folder of the warehouse export")
    parser.add_argument("--source", help="schema to validate a deployment against")
    parser.add_argument("--clone", help="deployed schema to validate")
    parser.add_argument("--database", help="catalog of both schemas (default: the session's own)")
    parser.add_argument("--csv", help="also write the result as a CSV report into this folder")
    parser.add_argument("--show", type=int, default=50, help="rows to print (0: none)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.source or args.clone:
        if not (args.source and args.clone) or args.job:
            parser.error("--source and --clone go together, without a job")
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("twinscope validation").getOrCreate()
        verdicts = workflows.deployment_validation(spark, args.source, args.clone, args.database, args.csv)
        verdicts.show(truncate=False)
        return int(verdicts.where("status = 'Fail'").count() > 0)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")

    from pyspark.sql import SparkSession

    from twinscope.sources import export

    spark = SparkSession.builder.appName(f"twinscope {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.csv:
        print(export.export_report(result, args.csv, args.job))
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
