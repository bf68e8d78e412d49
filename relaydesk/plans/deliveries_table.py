"""The all-span deliveries written once as a day-partitioned columnar table.

Every whole-history analysis starts from the same relation: each SMS result
document parsed, its transfer reports exploded and joined to gateway and
tenant.  Parsing the JSON documents is the dominant cost, so a team running
many analyses writes that relation once with ``write_deliveries`` and points
the analyses of ``delivery_history``, ``delivery_windows`` and
``delivery_models`` at ``read_deliveries``: they then read a few typed
columns, and a filter on ``day`` prunes whole partitions.

Days are written with dynamic partition overwrite, so refreshing a range of
days (for late results) replaces only those days' partitions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.functions.timeparts import ntz_literal
from relaydesk.operators.filters import ALL_TENANTS
from relaydesk.plans.sms_report import delivery_rows
from relaydesk.sources.tables import SourceTables

DELIVERY_TABLE_COLUMNS = [
    "fqdn",
    "sms_driver_name",
    "inserted",
    "hoursent",
    "destination",
    "successful",
    "error",
    "service_task_request_fk",
    "id",
    "gateway_id",
    "inserted_raw",
]


def write_deliveries(
    tables: SourceTables,
    out: str,
    excluded: Sequence[str] = (),
    first: _dt.date | None = None,
    last: _dt.date | None = None,
) -> None:
    """Write the all-span deliveries (optionally only ``first``..``last``) under ``out``, one partition per day.

    Rows are rebalanced by day before the write: a small day goes to one task,
    a large one is split over as many as its size needs, so files are neither
    many and small nor written by a single task.
    """
    results = tables.results
    if first is not None:
        results = results.where(F.col("inserted") >= ntz_literal(first))
    if last is not None:
        results = results.where(F.col("inserted") < ntz_literal(last + _dt.timedelta(days=1)))
    rows = delivery_rows(results, tables, ALL_TENANTS, excluded).select(
        *DELIVERY_TABLE_COLUMNS, F.to_date("inserted_raw").alias("day")
    )
    (
        rows.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(out)
    )


def read_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The written deliveries, with the ``day`` partition column."""
    return spark.read.parquet(out)
