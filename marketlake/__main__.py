"""Command line: ``python -m marketlake`` (or ``spark-submit -m``-style launchers).

    python -m marketlake refresh SOURCE_FOLDER WAREHOUSE_ROOT [--loaded-at "2025-01-01 00:00:00"]
    python -m marketlake reports WAREHOUSE_ROOT
    python -m marketlake job NAME SOURCE_FOLDER [--show 20]

``refresh`` rebuilds every layer and prints the rows written per table;
``reports`` runs the four dashboard reports on the published warehouse;
``job`` runs any job of :mod:`marketlake.plans.jobs` and shows its first rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild every layer from the source tables")
    refresh.add_argument("source")
    refresh.add_argument("root")
    refresh.add_argument("--loaded-at", default=None)
    reports = sub.add_parser("reports", help="run the dashboard reports on the published warehouse")
    reports.add_argument("root")
    job = sub.add_parser("job", help="run one job and show its first rows")
    job.add_argument("name")
    job.add_argument("source")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketlake-{args.command}").getOrCreate()
    from marketlake.plans import jobs, pipeline
    from marketlake.plans.store import LayerStore

    if args.command == "refresh":
        pipeline.warehouse_refresh(spark, args.source, args.root, args.loaded_at).show(100, truncate=False)
    elif args.command == "reports":
        jobs.run_dashboard_reports(LayerStore(spark, args.root)).show(truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.source).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
