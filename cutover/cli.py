"""Command line for the daily batch, run with spark-submit or python -m.

    python -m cutover.cli convert-tables    --tables DIR --out DIR
    python -m cutover.cli convert-reconcile --tables DIR --out DIR
    python -m cutover.cli reconcile         --tables DIR --out DIR
    python -m cutover.cli resume            --tables DIR --out DIR

``--tables`` is the folder of input tables (Parquet). The reconciling commands
exit with status 1 when any run date does not match, so a scheduler sees the
mismatch; conversion failures exit with status 2.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cutover.operators.report import read_report, render_text
from cutover.plans import batch, risk
from cutover.plans.sheet import SheetError


def _mismatches(counts) -> int:
    return counts.where(~F.col("verdict")).count()


def _print_rows(df) -> None:
    """Prints every row, fetching them part by part."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cutover")
    parser.add_argument("command", choices=["convert-tables", "convert-reconcile", "reconcile", "resume"])
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--out", required=True, help="folder for converted tables and reports")
    parser.add_argument("--print-report", action="store_true", help="print the saved report as text")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cutover {args.command}").getOrCreate()

    if args.command == "convert-tables":
        status = batch.convert_tables(spark, args.tables, out=args.out)
        _print_rows(status.orderBy("table_nm", "run_date"))
        return 2 if status.where(F.col("status") == "failed").take(1) else 0
    try:
        if args.command == "convert-reconcile":
            counts = risk.convert_and_reconcile_risk(spark, args.tables, out=args.out)
        elif args.command == "reconcile":
            counts = risk.reconcile_risk(spark, args.tables, out=args.out)
        else:
            counts = risk.resume_risk_master(spark, args.tables, out=args.out)
    except SheetError as exc:
        print(f"conversion failed: {exc}", file=sys.stderr)
        return 2
    _print_rows(counts.orderBy("run_date"))
    if args.print_report:
        for line in render_text(read_report(spark, f"{args.out}/report")):
            print(line)
    bad = _mismatches(counts)
    if bad:
        print(f"{bad} run dates do not match; the report is under {args.out}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
