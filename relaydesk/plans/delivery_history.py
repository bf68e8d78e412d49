"""Whole-history delivery analytics for operators of the messaging platform.

Every function here starts from the all-span deliveries (``sms_deliveries``
without day bounds) or from the raw result table, and is a plain grouped
aggregation or join: partial aggregates are taken before each shuffle, so a
gateway or tenant that carries a large share of the rows costs one row per
task on the wire, never a single oversized group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from relaydesk.operators.filters import failure_predicate
from relaydesk.plans.sms_report import SUMMARY_KEYS, sms_transfer_reports
from relaydesk.functions.documents import json_text, parse_document
from relaydesk.functions.keys import uuid_or_null
from relaydesk.functions.timeparts import utc_instant
from relaydesk.operators.joins import bounded_broadcast, tenant_dimension

ALL_SPAN_OUTPUT = ["fqdn", "sms_driver_name", "inserted", "hoursent", "destination", "successful", "error"]


def _failures() -> F.Column:
    return F.count(F.when(failure_predicate(F.col("successful")), F.lit(1)))


def _rate(num: str, den: str) -> F.Column:
    return (F.col(num) / F.col(den)).cast("double")


def summary_all_days(deliveries: DataFrame) -> DataFrame:
    """Hourly summary over every stored row, sorted like the daily summary."""
    counted = deliveries.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).cast("int").alias("sms_sent_counter"))
    return counted.orderBy(*[F.asc_nulls_last(k) for k in SUMMARY_KEYS])


def tenant_daily_totals(deliveries: DataFrame) -> DataFrame:
    """Per tenant and calendar day: deliveries, failures, unknown statuses, failure rate."""
    per_day = deliveries.groupBy("fqdn", F.to_date("inserted_raw").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        _failures().alias("failures"),
        F.count(F.when(F.col("successful").isNull(), F.lit(1))).alias("unknown"),
    )
    return per_day.withColumn("failure_rate", _rate("failures", "deliveries"))


def gateway_failure_rate(deliveries: DataFrame) -> DataFrame:
    """Per matched gateway (by stored id): deliveries, failures and failure rate."""
    # Name and tenant depend on the gateway, so grouping by them adds no groups.
    per_gateway = deliveries.groupBy("gateway_id", "sms_driver_name", "fqdn").agg(
        F.count(F.lit(1)).alias("deliveries"),
        _failures().alias("failures"),
    )
    return per_gateway.withColumn("failure_rate", _rate("failures", "deliveries")).select(
        "gateway_id", "sms_driver_name", "fqdn", "deliveries", "failures", "failure_rate"
    )


def error_breakdown(deliveries: DataFrame) -> DataFrame:
    """Failed deliveries per tenant and error text, the text compared exactly."""
    failed = deliveries.where(failure_predicate(F.col("successful")))
    return failed.groupBy("fqdn", "error").agg(F.count(F.lit(1)).alias("failures"))


def hourly_profile(deliveries: DataFrame) -> DataFrame:
    """Deliveries and failures per tenant and hour of day (0-23)."""
    return deliveries.groupBy("fqdn", F.hour("inserted_raw").alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"), _failures().alias("failures")
    )


def top_destinations(deliveries: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` destinations with most deliveries; ties by destination, binary order.

    The counts are a grouped aggregate; only the final ranking is a global
    sort-with-limit, which Spark runs as a per-task top-n followed by one
    merge of at most ``n`` rows per task.
    """
    counted = deliveries.where(F.col("destination").isNotNull()).groupBy("destination").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    top = counted.orderBy(F.desc("deliveries"), F.asc("destination")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("deliveries"), F.asc("destination"))).cast("int")
    )
    return ranked.select("rank", "destination", "deliveries")


def orphan_deliveries(deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """Deliveries whose request is missing: a NULL fk, or an fk naming no request.

    One left join reads the results once.  NULL keys match nothing, so they
    are given random keys of their own and spread over the tasks.
    """
    fk = F.col("service_task_request_fk")
    keyed = deliveries.withColumn("_fk", F.coalesce(fk, F.concat(F.lit("null "), F.xxhash64("inserted", "destination").cast("string"))))
    known = requests.select(F.col("id").alias("request_id"))
    missing = keyed.join(known, F.col("_fk") == F.col("request_id"), "left_anti")
    reason = F.when(fk.isNull(), F.lit("null_fk")).otherwise(F.lit("unknown_request"))
    return missing.select(*ALL_SPAN_OUTPUT, reason.alias("reason"))


def unmatched_transfer_reports(results: DataFrame, gateways: DataFrame, tenants: DataFrame) -> DataFrame:
    """Transfer reports dropped before the tenant filter, each with its first reason.

    Reasons, in order: ``no_gateway_id`` (NULL key), ``unknown_gateway`` (no
    gateway has that UUID value), ``no_tenant`` (the gateway names no known
    tenant), ``no_fqdn`` (the tenant has no host name).  The (gateway x tenant)
    dimension is broadcast behind a size check, so the reports of a busy
    gateway are not brought together.
    """
    reports = sms_transfer_reports(results).select(
        "id", "sms_configuration_id", uuid_or_null(F.col("sms_configuration_id")).alias("gateway_key")
    )
    tenant_dim = tenant_dimension(tenants)
    gw = gateways.select(
        uuid_or_null(F.col("id")).alias("gateway_key"),
        uuid_or_null(json_text("entity", "appId")).alias("app_key"),
    ).where(F.col("gateway_key").isNotNull())
    gw = gw.join(tenant_dim, gw["app_key"] == tenant_dim["tenant_key"], "left").select(
        "gateway_key", "fqdn", F.col("tenant_key").isNotNull().alias("has_tenant")
    )
    joined = reports.join(bounded_broadcast(gw, built_from=(gateways,)), "gateway_key", "left")
    reason = (
        F.when(F.col("sms_configuration_id").isNull(), F.lit("no_gateway_id"))
        .when(F.col("has_tenant").isNull(), F.lit("unknown_gateway"))
        .when(~F.col("has_tenant"), F.lit("no_tenant"))
        .when(F.col("fqdn").isNull(), F.lit("no_fqdn"))
    )
    return joined.select("id", "sms_configuration_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_results(results: DataFrame) -> DataFrame:
    """Result ids stored in more than one row, with the number of stored rows."""
    return results.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def request_retries(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests answered by two or more distinct results, with first and last times.

    Repeated stored rows are collapsed first (a grouped distinct on request
    and result id, partially aggregated per task), so copies count once.
    """
    request_ids = requests.select(F.col("id").alias("request_id"))
    answered = results.where(F.col("service_task_request_fk").isNotNull()).join(
        request_ids, results["service_task_request_fk"] == request_ids["request_id"], "left_semi"
    )
    per_result = answered.groupBy(F.col("service_task_request_fk").alias("request_id"), "id").agg(
        F.min("inserted").alias("lo"), F.max("inserted").alias("hi")
    )
    per_request = per_result.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.min("lo").alias("first_inserted"),
        F.max("hi").alias("last_inserted"),
    )
    return per_request.where(F.col("results") >= 2)


# Rows per block when finding late rows: a block is the unit one task orders.
LATE_BLOCK_ROWS = 1 << 20


def late_results(results_with_position: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Rows stored after a newer row of the same file, more than ``threshold`` behind.

    ``results_with_position`` carries ``file`` and ``row_index`` (the row's
    position in its file).  A file is cut into blocks of ``LATE_BLOCK_ROWS``
    positions; the newest time before each block comes from a small
    per-block aggregate with a running max over the blocks, and the newest
    time before each row inside its block from a window over that block only.
    No task ever holds more than one block, however large a file grows.
    """
    rows = results_with_position.withColumn("block", F.floor(F.col("row_index") / F.lit(LATE_BLOCK_ROWS)))
    block_max = rows.groupBy("file", "block").agg(F.max("inserted").alias("block_max"))
    before_block = block_max.select(
        "file",
        "block",
        F.max("block_max")
        .over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("prior_max"),
    )
    in_block = Window.partitionBy("file", "block").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("local_max", F.max("inserted").over(in_block))
    joined = local.join(before_block, ["file", "block"], "left")
    newest_before = F.greatest(F.col("local_max"), F.col("prior_max"))
    lateness = (
        F.unix_micros(utc_instant(newest_before)) - F.unix_micros(utc_instant(F.col("inserted")))
    ) / F.lit(1_000_000.0)
    return (
        joined.select("id", "inserted", lateness.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > F.lit(threshold_seconds))
    )


def read_results_with_position(spark: SparkSession, path: str) -> DataFrame:
    """The result table with each row's file and position in that file."""
    from relaydesk.sources.tables import RESULT, SCHEMAS

    df = spark.read.schema(SCHEMAS[RESULT]).parquet(path)
    return df.select(
        "id",
        "inserted",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def destination_first_seen(deliveries: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Per day from ``first`` to ``last``: destinations reached for the first time, and the running total.

    ``deliveries`` are all-span rows; a row counts on day D only when it lies
    strictly inside D, as in the daily report, so exact midnights count on no
    day.  Each destination's first day is a grouped min, so the result does
    not depend on how days are batched.  Days without deliveries appear with 0.
    """
    lo = F.lit(first).cast("timestamp_ntz")
    hi = F.lit(last + _dt.timedelta(days=1)).cast("timestamp_ntz")
    ts = F.col("inserted_raw")
    inside = deliveries.where(
        F.col("destination").isNotNull() & (ts > lo) & (ts < hi) & (ts > F.to_date(ts).cast("timestamp_ntz"))
    )
    first_day = inside.groupBy("destination").agg(F.min(F.to_date(ts)).alias("day"))
    new_per_day = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new_destinations"))
    calendar = calendar_days(deliveries.sparkSession, first, last)
    # The calendar has one row per day of the range; the join keeps empty days.
    per_day = calendar.join(new_per_day, "day", "left").fillna(0, ["new_destinations"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "day",
        F.col("new_destinations").cast("bigint").alias("new_destinations"),
        F.sum("new_destinations").over(running).cast("bigint").alias("cumulative"),
    )


def calendar_days(spark: SparkSession, first: _dt.date, last: _dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def retry_outcomes(results: DataFrame, requests: DataFrame) -> DataFrame:
    """For requests answered by two or more distinct results: how the retries ended.

    Per request: the number of distinct results, the first and last recorded
    time, the status text of the last result (latest time, then highest id)
    and ``recovered`` — the last result succeeded after an earlier one did not.
    Copies of a stored row count once.  Both groupings combine partial
    aggregates before their shuffle.
    """
    status = parse_document("entity", StructType([StructField("successful", StringType())]))["successful"]
    request_ids = requests.select(F.col("id").alias("request_id"))
    answered = results.where(F.col("service_task_request_fk").isNotNull()).join(
        request_ids, results["service_task_request_fk"] == request_ids["request_id"], "left_semi"
    )
    per_result = answered.groupBy(F.col("service_task_request_fk").alias("request_id"), "id").agg(
        F.min("inserted").alias("inserted"), F.max(status).alias("successful")
    )
    ok = F.coalesce(F.col("successful") == F.lit("true"), F.lit(False))
    per_request = per_result.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.min("inserted").alias("first_inserted"),
        F.max("inserted").alias("last_inserted"),
        F.max_by("successful", F.struct("inserted", "id")).alias("last_successful"),
        F.max_by(ok, F.struct("inserted", "id")).alias("_last_ok"),
        F.count(F.when(~ok, F.lit(1))).alias("_not_ok"),
    )
    recovered = F.col("_last_ok") & (F.col("_not_ok") > 0)
    return per_request.where(F.col("results") >= 2).select(
        "request_id", "results", "first_inserted", "last_inserted", "last_successful", recovered.alias("recovered")
    )


def gateway_daily_sla(deliveries: DataFrame, target: float) -> DataFrame:
    """Per gateway and calendar day: deliveries, successes, success rate and whether it met ``target``.

    A success is a status text of exactly 'true'; unknown statuses count as
    deliveries but not as successes.
    """
    per_day = deliveries.groupBy("gateway_id", F.to_date("inserted_raw").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("successful") == F.lit("true"), F.lit(1))).alias("successes"),
    )
    rate = (F.col("successes") / F.col("deliveries")).cast("double")
    return per_day.select(
        "gateway_id", "day", "deliveries", "successes", rate.alias("success_rate"), (rate >= F.lit(target)).alias("met_target")
    )


def transfer_status_agreement(deliveries: DataFrame) -> DataFrame:
    """Per matched gateway: how often a transfer report's own status contradicts its result.

    A gateway may stamp each transfer report ``SENT`` or ``FAILED`` while the
    result carries its own success flag, which is what every report counts.
    ``sent_but_failed`` are reports marked sent whose result reads as a failure,
    ``failed_but_succeeded`` reports marked failed whose result reads 'true', and
    ``status_without_outcome`` reports with a status but no success flag.  The
    rate is over the reports that carry a status, NULL when none does.  Status
    text is compared after trimming and upper-casing.
    """
    status = F.upper(F.trim(F.col("transfer_status")))
    successful = F.col("successful")
    sent_failed = (status == F.lit("SENT")) & failure_predicate(successful)
    failed_ok = (status == F.lit("FAILED")) & (successful == F.lit("true"))
    per_gateway = deliveries.groupBy("gateway_id", "sms_driver_name", "fqdn").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("transfer_status").alias("with_status"),
        F.count(F.when(sent_failed, F.lit(1))).alias("sent_but_failed"),
        F.count(F.when(failed_ok, F.lit(1))).alias("failed_but_succeeded"),
        F.count(F.when(F.col("transfer_status").isNotNull() & successful.isNull(), F.lit(1))).alias(
            "status_without_outcome"
        ),
    )
    disagreements = F.col("sent_but_failed") + F.col("failed_but_succeeded")
    rate = F.when(F.col("with_status") > 0, (disagreements / F.col("with_status")).cast("double"))
    return per_gateway.select(
        "gateway_id",
        "sms_driver_name",
        "fqdn",
        "deliveries",
        "with_status",
        "sent_but_failed",
        "failed_but_succeeded",
        "status_without_outcome",
        rate.alias("disagreement_rate"),
    )


def attempt_success(deliveries: DataFrame) -> DataFrame:
    """Per matched gateway and attempt number: deliveries, successes, failures and success rate.

    ``attempt`` is the result's own attempt counter as text; results without
    one form the NULL group.  Comparing a gateway's later attempts with its
    first shows whether resending after a failure pays off on that route.
    """
    per_attempt = deliveries.groupBy("gateway_id", "sms_driver_name", "fqdn", "attempt").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("successful") == F.lit("true"), F.lit(1))).alias("successes"),
        _failures().alias("failures"),
    )
    return per_attempt.withColumn("success_rate", _rate("successes", "deliveries")).select(
        "gateway_id", "sms_driver_name", "fqdn", "attempt", "deliveries", "successes", "failures", "success_rate"
    )
