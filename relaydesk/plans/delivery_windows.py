"""Time windows and approximate statistics over the whole delivery history.

All functions take the all-span deliveries (``sms_report.all_span_deliveries``)
and use Spark's built-in window and sketch aggregates, so partial aggregates
are combined map-side before every shuffle: a gateway or destination holding
a large share of the rows contributes one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaydesk.functions.timeparts import hour_bucket
from relaydesk.operators.filters import failure_predicate
from relaydesk.session import ensure_checkpoint_dir

ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


def gateway_failure_sliding(deliveries: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Deliveries and failures per gateway in sliding windows on the unrounded time.

    Windows start at multiples of ``slide``; with a one-hour length and a
    fifteen-minute slide each delivery falls in four windows.
    """
    win = F.window("inserted_raw", length, slide)
    counted = deliveries.groupBy("gateway_id", win.alias("w")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(failure_predicate(F.col("successful")), F.lit(1))).alias("failures"),
    )
    return counted.select("gateway_id", F.col("w.start").alias("window_start"), "deliveries", "failures")


def destination_sessions(deliveries: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of deliveries to one destination: a gap of ``gap_minutes`` or more starts a new session.

    Two phases, so that a destination receiving a large share of all
    deliveries is not sessionised by a single task:

    1. sessions are found within each (destination, day) with Spark's session
       windows — the shuffle key includes the day, so a busy destination is
       spread over as many tasks as it has days;
    2. sessions that continue across midnight are stitched: per destination,
       ordered by start, a session joins the previous one when it starts
       before that one's end.  This step sees one row per day-session, which
       for a busy destination is about one per day.

    Spark's session windows merge an event that starts exactly where the
    current session ends, so the gap handed to them is one microsecond short
    and the microsecond is added back to the end: a delivery exactly
    ``gap_minutes`` after the previous one opens a new session, and
    ``session_end`` is the last delivery plus ``gap_minutes``.
    """
    gap = f"{gap_minutes * 60 - 1} seconds 999999 microseconds"
    rows = deliveries.where(F.col("destination").isNotNull() & F.col("inserted_raw").isNotNull())
    per_day = rows.groupBy(
        "destination", F.to_date("inserted_raw").alias("day"), F.session_window("inserted_raw", gap).alias("s")
    ).agg(F.count(F.lit(1)).alias("deliveries"))
    pieces = per_day.select(
        "destination",
        F.col("s.start").alias("start"),
        (F.col("s.end") + F.expr(ONE_MICROSECOND)).alias("end"),
        "deliveries",
    )
    by_start = Window.partitionBy("destination").orderBy("start")
    opens = F.when(F.col("start") < F.lag("end").over(by_start), F.lit(0)).otherwise(F.lit(1))
    numbered = pieces.withColumn("opens", opens).withColumn(
        "session", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("destination", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
    ).drop("session")


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_destinations(deliveries: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct destinations per tenant and day (HyperLogLog++ per group)."""
    rows = deliveries.where(F.col("destination").isNotNull())
    return rows.groupBy("fqdn", F.to_date("inserted_raw").alias("day")).agg(
        F.approx_count_distinct("destination", rsd).alias("estimate")
    )


def top_destinations_by_share(deliveries: DataFrame, share: float = 0.01) -> DataFrame:
    """Destinations receiving at least ``share`` of all deliveries, with their delivery counts.

    The grouped counts are written once; their sum is the total that the
    share refers to, so the result documents are read a single time.
    """
    ensure_checkpoint_dir(deliveries.sparkSession)
    named = deliveries.where(F.col("destination").isNotNull())
    counted = named.groupBy("destination").agg(F.count(F.lit(1)).alias("deliveries")).checkpoint(eager=True)
    total = counted.agg(F.sum("deliveries")).first()[0] or 0
    return counted.where(F.col("deliveries") >= F.lit(share * total))


def approx_delivery_quantiles(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per gateway, approximate 50th, 90th and 99th percentile of its nonzero hourly delivery counts."""
    hourly = deliveries.groupBy("gateway_id", hour_bucket("inserted_raw").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    per_gateway = hourly.groupBy("gateway_id").agg(q.alias("q"))
    return per_gateway.select(
        "gateway_id",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
