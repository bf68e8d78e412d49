"""Results that failed several times in a row, per gateway and per destination number.

Both analyses depend on the order of a gateway's or number's results.  One
gateway can carry a large share of all rows, so no task puts all results of
one in order.  The history is cut into stretches of time; each stretch is
summarised by its own task, and only the summaries, a few rows per stretch,
are put in order and joined up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaydesk.functions.timeparts import hour_bucket

# Failures in a row that make an outage, or a number unreachable.
LEAST_FAILURES = 3


def _failed() -> Column:
    return F.col("successful") != F.lit("true")


def _with_outcome(deliveries: DataFrame) -> DataFrame:
    """Deliveries that can be put in order and counted as a success or a failure."""
    return deliveries.where(F.col("successful").isNotNull() & F.col("inserted_raw").isNotNull())


def gateway_outages(deliveries: DataFrame, least_failures: int = LEAST_FAILURES) -> DataFrame:
    """Runs of ``least_failures`` or more successive failed results per gateway, with start, end and recovery.

    ``deliveries`` are all-span deliveries.  A gateway's results are ordered by
    unrounded time, then by id; a stored copy or a second transfer report of a
    result counts once.  A failure is any status other than exactly 'true'.
    Results without a status or a time take no part.  ``recovered_at`` is the
    time of the gateway's next result, NULL while there is none.

    Each hour of a gateway is reduced to its runs of equal outcome.  Runs that
    start or end with the hour may go on in the next one; of the others only
    outages are kept.  So the second step sees a few rows per gateway and hour.
    """
    hour = hour_bucket("inserted_raw").alias("hour")
    results = _with_outcome(deliveries).groupBy("gateway_id", hour, "id").agg(
        F.min("inserted_raw").alias("at"), F.max(_failed()).alias("failed"), *[F.max(c).alias(c) for c in ("sms_driver_name", "fqdn")]
    )
    in_hour = Window.partitionBy("gateway_id", "hour").orderBy("at", "id")
    changes = F.coalesce(F.lag("failed").over(in_hour) != F.col("failed"), F.lit(False)).cast("int")
    numbered = results.select("*", changes.alias("changes"), F.lead("at").over(in_hour).alias("next_at"))
    numbered = numbered.withColumn("run", F.sum("changes").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct("at", "id")
    runs = numbered.groupBy("gateway_id", "hour", "run").agg(
        F.first("failed").alias("failed"),
        F.min(place).alias("first"),
        F.max("at").alias("last_at"),
        F.count(F.lit(1)).alias("results"),
        F.max_by("next_at", place).alias("next_at"),
        *[F.max(c).alias(c) for c in ("sms_driver_name", "fqdn")],
    )
    opens, closes = F.col("run") == 0, F.col("next_at").isNull()
    # The first run of an hour stays even if it is a success: it ends a run of failures before it.
    pieces = runs.where(opens | (F.col("failed") & (closes | (F.col("results") >= least_failures))))

    of_gateway = Window.partitionBy("gateway_id").orderBy("first")
    goes_on = opens & F.col("failed") & F.lag(closes & F.col("failed"), 1, False).over(of_gateway)
    pieces = pieces.select(
        "*",
        (~goes_on).cast("int").alias("begins"),
        F.coalesce("next_at", F.lead("first.at").over(of_gateway)).alias("followed_at"),
    )
    joined = pieces.withColumn("outage", F.sum("begins").over(of_gateway.rowsBetween(Window.unboundedPreceding, 0)))
    outages = joined.where("failed").groupBy("gateway_id", "outage").agg(
        F.min("first").alias("first"),
        F.max("sms_driver_name").alias("sms_driver_name"),
        F.max("fqdn").alias("fqdn"),
        F.max("last_at").alias("outage_end"),
        F.sum("results").alias("failures"),
        F.max_by("followed_at", "first").alias("recovered_at"),
    )
    return outages.where(F.col("failures") >= least_failures).select(
        "gateway_id",
        F.col("first.id").alias("first_result_id"),
        "sms_driver_name",
        "fqdn",
        F.col("first.at").alias("outage_start"),
        "outage_end",
        "failures",
        "recovered_at",
    )


def unreachable_numbers(deliveries: DataFrame, least_failures: int = LEAST_FAILURES) -> DataFrame:
    """Destination numbers whose latest ``least_failures`` or more results all failed.

    ``deliveries`` are all-span deliveries.  A number is the destination's
    digits 0-9; deliveries without a digit, a status or a time take no part.
    Results are ordered by unrounded time, then by id; a stored copy or a second
    transfer report to the same number counts once.  ``failures`` are the
    results since the last success, ``failing_since`` the time of the first of
    them, ``last_success`` NULL if the number never accepted a message, and
    ``gateways`` the number of gateways that the failures went through.

    Each day of a number is reduced to its last success and the failures after
    it.  The days from the number's last success on are then added up.  The
    deliveries are shuffled once, to the day of their number; only the days'
    sums, one row each, go on to their number.
    """
    digits = F.regexp_replace("destination", "[^0-9]", "")
    numbered = _with_outcome(deliveries).withColumn("number", digits).where(F.col("number") != "")
    day = F.to_date("inserted_raw").alias("day")
    reports = numbered.select("number", day, "id", "inserted_raw", _failed().alias("failed"), "gateway_id")
    # Grouping by id first would shuffle every result a second time to find its day's last success.
    reports = reports.repartition("number", "day")
    in_result = Window.partitionBy("number", "day", "id").orderBy("inserted_raw")
    of_result = in_result.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    results = reports.select(
        "number",
        "day",
        "id",
        "gateway_id",
        F.min("inserted_raw").over(of_result).alias("at"),
        F.max("failed").over(of_result).alias("failed"),
        (F.row_number().over(in_result) == 1).alias("first_report"),
    )
    place = F.struct("at", "id")
    success = F.max(F.when(~F.col("failed"), place)).over(Window.partitionBy("number", "day"))
    results = results.withColumn("success", success)
    latest = results.where(F.col("success").isNull() | (place >= F.col("success")))
    days = latest.groupBy("number", "day").agg(
        F.max("success.at").alias("success_at"),
        F.count_if(F.col("failed") & F.col("first_report")).alias("failures"),
        F.min(F.when(F.col("failed"), F.col("at"))).alias("failing_since"),
        F.collect_set(F.when(F.col("failed"), F.col("gateway_id"))).alias("used"),
    )
    last = F.max("success_at").over(Window.partitionBy("number"))
    open_days = days.withColumn("last", last).where(F.col("last").isNull() | (F.col("day") >= F.to_date("last")))
    per_number = open_days.groupBy("number").agg(
        F.sum("failures").alias("failures"),
        F.min("failing_since").alias("failing_since"),
        F.max("last").alias("last_success"),
        F.size(F.array_distinct(F.flatten(F.collect_set("used")))).cast("long").alias("gateways"),
    )
    return per_number.where(F.col("failures") >= least_failures)
