"""Run a report job from the command line, e.g. under ``spark-submit``.

    spark-submit --py-files relaydesk.zip relaydesk/cli.py summary --tables s3://bucket/platform --day 2025-03-14 \\
        --exclude loadtest.example.net --out s3://bucket/reports/summary
    spark-submit --py-files relaydesk.zip relaydesk/cli.py detail --tables ... --day @today --export-table reports.public_report
    spark-submit --py-files relaydesk.zip relaydesk/cli.py sql --tables ... --sql-file summary.sql --param day=2025-03-14 --out ...
    spark-submit --py-files relaydesk.zip relaydesk/cli.py settings --tables ... --day 2025-03-14 \\
        --settings s3://bucket/jobs/summary.properties --settings s3://bucket/jobs/count.properties
    spark-submit --py-files relaydesk.zip relaydesk/cli.py gateway-failure-rate --tables ... --exclude loadtest.example.net --out ...

A job's result is written as Parquet to ``--out`` or published into an
all-text report table with ``--export-table`` (header on, replace unless
``--append``).  The ``settings`` job takes both query and destination from
settings files, run in the order given (``relaydesk.plans.settings_export``
describes them); the first that fails ends the run.  Day and tenant accept
the unset forms (text starting with '@'), which mean today and all tenants.  The whole-history jobs ignore
``--day`` and read every result of the chosen tenants.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from relaydesk.plans import delivery_history as history
from relaydesk.plans import sms_report as report
from relaydesk.plans import failure_runs, stored_reports
from relaydesk.plans.settings_export import run_settings_export
from relaydesk.session import apply_scale_settings
from relaydesk.sources.report_sink import APPEND, REPLACE, export
from relaydesk.sources.tables import SourceTables

REPORTS = {
    "deliveries": report.sms_deliveries,
    "count": report.sms_count,
    "summary": report.sms_summary,
    "detail": report.sms_detail,
    "failures": report.sms_failures,
}

# The job whose settings files name query and destination.
SETTINGS_JOB = "settings"

# Whole-history analyses over the all-span deliveries; each takes (deliveries, args).
HISTORY = {
    "all-days-summary": lambda d, a: history.summary_all_days(d),
    "tenant-daily-totals": lambda d, a: history.tenant_daily_totals(d),
    "gateway-failure-rate": lambda d, a: history.gateway_failure_rate(d),
    "gateway-daily-sla": lambda d, a: history.gateway_daily_sla(d, a.target),
    "error-breakdown": lambda d, a: history.error_breakdown(d),
    "hourly-profile": lambda d, a: history.hourly_profile(d),
    "top-destinations": lambda d, a: history.top_destinations(d),
    "transfer-status-agreement": lambda d, a: history.transfer_status_agreement(d),
    "attempt-success": lambda d, a: history.attempt_success(d),
    "gateway-outages": lambda d, a: failure_runs.gateway_outages(d),
    "unreachable-numbers": lambda d, a: failure_runs.unreachable_numbers(d),
}


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="relaydesk", description=__doc__.split("\n")[0])
    p.add_argument("job", choices=[*REPORTS, *HISTORY, "sql", SETTINGS_JOB])
    p.add_argument("--tables", required=True, help="folder of the platform's Parquet tables, or catalog:<database>")
    p.add_argument("--day", default=None, help="report day (yyyy-mm-dd); unset means today")
    p.add_argument("--tenant", default="all", help="one tenant host name, or 'all'")
    p.add_argument("--exclude", action="append", default=[], help="tenant hidden from 'all' and from message text")
    p.add_argument("--sql-file", help="stored report query for the 'sql' job")
    p.add_argument("--param", action="append", default=[], help="name=value bound into the stored query")
    p.add_argument("--target", type=float, default=0.95, help="daily success rate a gateway must reach")
    p.add_argument("--settings", action="append", default=[], help="settings file for the 'settings' job; may be repeated")
    target = p.add_mutually_exclusive_group()
    target.add_argument("--out", help="write the result as Parquet here")
    target.add_argument("--export-table", help="publish the result into this report table")
    p.add_argument("--append", action="store_true", help="append to the report table instead of replacing")
    p.add_argument("--no-header", action="store_true", help="publish without the header row")
    args = p.parse_args(argv)
    if args.job == SETTINGS_JOB:
        if not args.settings or args.out or args.export_table:
            p.error("the 'settings' job needs --settings and takes its destination from there")
    elif not args.out and not args.export_table:
        p.error("one of --out and --export-table is required")
    return args


def query_parameters(args: argparse.Namespace) -> dict[str, object]:
    """What a stored query can name: day, tenant, excluded, and the --param values."""
    given: dict[str, object] = dict(p.split("=", 1) for p in args.param)
    return {"day": args.day, "tenant": args.tenant, "excluded": list(args.exclude)} | given


def load_tables(spark: SparkSession, where: str) -> SourceTables:
    if where.startswith("catalog:"):
        return SourceTables.from_catalog(spark, where.removeprefix("catalog:") or None)
    return SourceTables.from_parquet(spark, where)


def build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = load_tables(spark, args.tables)
    if args.job == "sql":
        if not args.sql_file:
            raise SystemExit("the 'sql' job needs --sql-file")
        sql = spark.sparkContext.wholeTextFiles(args.sql_file).values().first()
        return stored_reports.run_stored_report(spark, tables, sql, query_parameters(args))
    scope = report.Scope(day=args.day, tenant=args.tenant, excluded=tuple(args.exclude))
    if args.job in HISTORY:
        deliveries = report.all_span_deliveries(tables, scope.resolved_tenant, scope.excluded)
        return HISTORY[args.job](deliveries, args)
    return REPORTS[args.job](tables, scope)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = SparkSession.builder.appName(f"relaydesk-{args.job}").getOrCreate()
        apply_scale_settings(spark)
    if args.job == SETTINGS_JOB:
        tables = load_tables(spark, args.tables)
        for path in args.settings:
            load = run_settings_export(spark, tables, path, query_parameters(args))
            print(f"{path}: loaded {load.rows_loaded} records of {load.columns} columns")
        return 0
    result = build(spark, args)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        mode = APPEND if args.append else REPLACE
        load = export(spark, result, args.export_table, mode=mode, header=not args.no_header)
        print(f"loaded {load.rows_loaded} records of {load.columns} columns into {args.export_table}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
