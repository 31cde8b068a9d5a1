"""Command line: ``python -m orderlake refresh ...`` or ``python -m orderlake job NAME ...``.

``refresh`` runs the daily refresh and exits with status 1 when the row-count
gate or an error-severity check fails (after the report is written), and 0
otherwise, so a scheduler can retry or alert on it. ``job`` runs one job
over a folder of raw tables, stores its result as Parquet in a new folder and
exits with status 1 if that is a report with a failed gate or error check.
Cluster settings come from the usual Spark configuration (spark-defaults or
the environment of ``python -m orderlake``).
"""

from __future__ import annotations

import argparse
import sys

from orderlake import jobs
from orderlake.plans import quality, refresh
from orderlake.session import build_session


#: Rows of a job's stored report that fail the run.
GATES = {"quality_report": "status = 'fail'", "daily_refresh": "status = 'fail'", "verify_row_counts": "NOT passed"}


def _job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="ingest both exports, gate on counts, build marts, check quality")
    r.add_argument("--orders", required=True, help="order export (file or folder)")
    r.add_argument("--items", required=True, help="order-line export (file or folder)")
    r.add_argument("--target", required=True, help="folder for the published tables, marts and report")
    r.add_argument("--expect-orders", type=int, required=True)
    r.add_argument("--expect-items", type=int, required=True)
    r.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    r.add_argument("--buckets", type=int, default=None, help="also publish both tables bucketed by order_id")
    r.add_argument("--table-prefix", default="", help="catalog name prefix for bucketed tables")

    j = sub.add_parser("job", help="run one job over a folder of raw tables")
    j.add_argument("name", choices=_job_names())
    j.add_argument("--root", required=True, help="folder holding purchase_orders, order_items, order_status_feed")
    j.add_argument("--out", required=True, help="where to store the result as Parquet")

    args = parser.parse_args(argv)
    spark = build_session("orderlake-" + args.command)
    if args.command == "refresh":
        expected = {"orders": args.expect_orders, "order_items": args.expect_items}
        try:
            report = refresh.daily_refresh(
                spark,
                args.orders,
                args.items,
                args.target,
                expected,
                args.format,
                buckets=args.buckets,
                table_prefix=args.table_prefix,
            )
        except quality.RowCountGateFailed as failed:
            failed.report.show(truncate=False)
            print(f"refresh stopped: {failed}", file=sys.stderr)
            return 1
        except quality.QualityGateFailed as failed:
            failed.report.show(truncate=False)
            print(f"refresh failed its checks: {failed}", file=sys.stderr)
            return 1
        report.show(truncate=False)
        return 0
    result = getattr(jobs, f"{args.name}_job")(spark, args.root)
    result.write.mode("errorifexists").parquet(args.out)
    failures = spark.read.parquet(args.out).where(GATES[args.name]) if args.name in GATES else None
    if failures is not None and failures.count():
        failures.show(truncate=False)
        print(f"{args.name} failed; its report is in {args.out}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
