"""Keeping the hourly summary stored: a restartable daily backfill and incremental merges.

``backfill_daily_summaries`` writes the daily summary of every day in a range
as one partition per day.  Days are processed in chunks, one Spark job per
chunk with the chunk's time bounds pushed to the scan; each chunk is written
with dynamic partition overwrite, so only its days' partitions are replaced
and a partition half-written by a stopped run is redone whole.  A small
ledger of finished days is appended after each chunk commits, so a restart
skips the days already written.

``merge_results`` folds a batch of newly arrived results (late ones
included) into a stored all-history summary through ``SummaryStore``: the
batch is summarised on its own and its counts are added per group, so the
stored history is never recomputed, and a batch id applied once is skipped.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from relaydesk.functions.timeparts import ntz_literal
from relaydesk.operators.filters import ALL_TENANTS
from relaydesk.plans.sms_report import SUMMARY_KEYS, delivery_rows
from relaydesk.sources.summary_store import ADD, SummaryStore, is_missing_path
from relaydesk.sources.tables import SourceTables

SUMMARY_SCHEMA = StructType(
    [
        StructField("successful", StringType()),
        StructField("fqdn", StringType()),
        StructField("sms_driver_name", StringType()),
        StructField("hoursent", TimestampNTZType()),
        StructField("sms_sent_counter", IntegerType()),
    ]
)
DAILY_SCHEMA = StructType([StructField("day", DateType()), *SUMMARY_SCHEMA.fields])
_DONE_SCHEMA = StructType([StructField("day", DateType())])


def _days(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _done_days(spark: SparkSession, path: str) -> set[_dt.date]:
    try:
        return {r.day for r in spark.read.schema(_DONE_SCHEMA).parquet(path).collect()}
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return set()


def daily_summary_rows(tables: SourceTables, days: Sequence[_dt.date], excluded: Sequence[str]) -> DataFrame:
    """The daily summary of each of ``days`` with a ``day`` column, from one scan.

    A delivery belongs to the day strictly inside whose bounds it lies, so
    rows at exactly midnight belong to no day, as in the daily report.
    """
    lo, hi = ntz_literal(min(days)), ntz_literal(max(days) + _dt.timedelta(days=1))
    results = tables.results.where((F.col("inserted") > lo) & (F.col("inserted") < hi))
    rows = delivery_rows(results, tables, ALL_TENANTS, excluded)
    day = F.to_date("inserted_raw")
    inside = rows.where((F.col("inserted_raw") > day.cast("timestamp_ntz")) & day.isin(list(days)))
    counted = inside.groupBy(day.alias("day"), *SUMMARY_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("sms_sent_counter")
    )
    return counted


def backfill_daily_summaries(
    spark: SparkSession,
    tables: SourceTables,
    first: _dt.date,
    last: _dt.date,
    out: str,
    excluded: Sequence[str] = (),
    days_per_job: int = 7,
) -> DataFrame:
    """Write the daily summary of every day from ``first`` to ``last`` under ``out``, one partition per day.

    Returns the stored rows of those days.  Rerunning is idempotent; after a
    stop it writes only the days not yet recorded as finished.
    """
    data, done_path = f"{out.rstrip('/')}/data", f"{out.rstrip('/')}/_days_done"
    done = _done_days(spark, done_path)
    pending = [d for d in _days(first, last) if d not in done]
    for i in range(0, len(pending), days_per_job):
        chunk = pending[i : i + days_per_job]
        summary = daily_summary_rows(tables, chunk, excluded)
        (
            summary.repartition("day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(data)
        )
        spark.createDataFrame([(d,) for d in chunk], _DONE_SCHEMA).coalesce(1).write.mode("append").parquet(done_path)
    return read_daily_summaries(spark, out, first, last)


def read_daily_summaries(spark: SparkSession, out: str, first: _dt.date, last: _dt.date) -> DataFrame:
    """Stored daily summaries of ``first`` to ``last``; the day filter prunes partitions."""
    data = f"{out.rstrip('/')}/data"
    try:
        stored = spark.read.schema(DAILY_SCHEMA).option("basePath", data).parquet(data)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], DAILY_SCHEMA)
    return stored.where(F.col("day").between(F.lit(first), F.lit(last))).select(*DAILY_SCHEMA.names)


def summary_store(spark: SparkSession, root: str) -> SummaryStore:
    return SummaryStore(spark, root, SUMMARY_KEYS, "sms_sent_counter", SUMMARY_SCHEMA, "hoursent")


def batch_summary(results: DataFrame, tables: SourceTables, excluded: Sequence[str]) -> DataFrame:
    """Hourly counts of the all-span deliveries in a batch of results."""
    rows = delivery_rows(results, tables, ALL_TENANTS, excluded)
    return rows.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).cast("int").alias("sms_sent_counter"))


def merge_results(
    spark: SparkSession, root: str, results: DataFrame, tables: SourceTables, excluded: Sequence[str], batch_id: str
) -> bool:
    """Add a batch of results to the stored summary at ``root`` once; False if already merged."""
    return summary_store(spark, root).apply(batch_summary(results, tables, excluded), batch_id, ADD)
