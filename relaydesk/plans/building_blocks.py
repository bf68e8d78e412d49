"""Each building block of the delivery reports, applied on its own to a source table.

The daily report is composed of small steps — key normalisation, document
reads, the array expansion, the joins, filters, time rounding, shaping for
the report table.  The functions here run one step over a whole source table
so it can be checked and timed in isolation, and so a data team can reuse a
step in ad-hoc analyses.  Each is a single DataFrame expression; the heavier
ones (joins, grouping) share their implementation with the reports.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from relaydesk.functions.documents import GATEWAY_SCHEMA, SMS_RESULT_TYPE, TENANT_SCHEMA, parse_document
from relaydesk.functions.keys import uuid_key, uuid_or_null
from relaydesk.functions.timeparts import day_bounds_col, hour_bucket, param_default, round_second, target_date
from relaydesk.operators.filters import (
    filter_day,
    filter_excluded,
    filter_failures,
    tenant_predicate,
)
from relaydesk.operators.joins import bounded_broadcast, gateway_dimension, request_texts
from relaydesk.operators.ordering import with_positions
from relaydesk.operators.shaping import null_pad, positional_columns, stringify, with_header
from relaydesk.plans.sms_report import sms_transfer_reports, text_prefix

# Top-level fields of a result document as text; ``transferReports`` is kept
# as raw JSON text so its length can be taken whatever its JSON type.
RESULT_SCAN_SCHEMA = StructType(
    [
        StructField("entityType", StringType()),
        StructField("successful", StringType()),
        StructField("error", StringType()),
        StructField("result", StructType([StructField("transferReports", StringType())])),
    ]
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _result_doc(results: DataFrame) -> DataFrame:
    """Results with their document parsed once into ``doc``."""
    return results.select("*", parse_document("entity", RESULT_SCAN_SCHEMA).alias("doc"))


def _tenant_fqdn(tenants: DataFrame) -> DataFrame:
    return tenants.select("id", parse_document("entity", TENANT_SCHEMA)["fqdn"].alias("fqdn"))


# --- keys, parameters, casts ----------------------------------------------------


def gateway_app_keys(gateways: DataFrame) -> DataFrame:
    """Each gateway's stored ``appId`` and its canonical UUID; malformed text fails the job."""
    raw = parse_document("entity", GATEWAY_SCHEMA)["appId"]
    return gateways.select("id", raw.alias("app_id_raw")).select(
        "id", "app_id_raw", uuid_key(F.col("app_id_raw"), "appId").alias("app_id")
    )


def tenants_selected(tenants: DataFrame, raws: Sequence[str | None], default: str, excluded: Sequence[str]) -> DataFrame:
    """For each tenant parameter text: the value it resolves to and how many tenants it selects.

    One scan of the tenant table computes every count as a conditional count.
    """
    values = [None if r is None else param_default(r, default) for r in raws]
    fqdn = F.col("fqdn")
    counts = _tenant_fqdn(tenants).agg(
        *[
            F.count(F.when(tenant_predicate(fqdn, v, excluded), F.lit(1))).alias(f"n{i}")
            if v is not None
            else F.lit(0).cast("bigint").alias(f"n{i}")
            for i, v in enumerate(values)
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(r).cast("string").alias("raw"), F.lit(v).cast("string").alias("value"), F.col(f"n{i}").alias("tenants"))
            for i, (r, v) in enumerate(zip(raws, values))
        ]
    )
    return counts.select(F.inline(rows))


def results_per_target_day(results: DataFrame, raws: Sequence[str | None]) -> DataFrame:
    """For each day parameter text: the day it means and the results stored strictly inside it.

    Unset texts resolve to today once, on the driver, so all outputs of a run
    share the day.  One scan computes every count.
    """
    days = [target_date(r) for r in raws]
    ts = F.col("inserted")
    counts = results.agg(
        *[
            F.count(F.when((ts > lo) & (ts < hi), F.lit(1))).alias(f"n{i}")
            for i, (lo, hi) in enumerate(day_bounds_col(F.lit(d)) for d in days)
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(r).cast("string").alias("raw"), F.lit(d).alias("day"), F.col(f"n{i}").alias("results"))
            for i, (r, d) in enumerate(zip(raws, days))
        ]
    )
    return counts.select(F.inline(rows))


def result_days(results: DataFrame) -> DataFrame:
    """Each calendar day holding results, with its open bounds (midnight to next midnight)."""
    days = results.where(F.col("inserted").isNotNull()).select(F.to_date("inserted").alias("day")).distinct()
    lo, hi = day_bounds_col(F.col("day"))
    return days.select("day", lo.alias("lo"), hi.alias("hi"))


def rounded_times(results: DataFrame) -> DataFrame:
    return results.select("id", "inserted", round_second("inserted").alias("rounded"))


def hour_buckets(results: DataFrame) -> DataFrame:
    return results.select("id", "inserted", hour_bucket("inserted").alias("hoursent"))


def checked_int(col):
    """Cast to a 32-bit integer; a value out of range fails the job instead of wrapping."""
    return F.when(col.isNull(), F.lit(None).cast("int")).when(
        (col >= F.lit(INT_MIN)) & (col <= F.lit(INT_MAX)), col.cast("int")
    ).otherwise(F.raise_error(F.concat(F.lit("integer overflow: "), col.cast("string"))))


def tenant_versions(tenants: DataFrame) -> DataFrame:
    return tenants.select(
        "id",
        F.col("version_number").cast("string").alias("version_text"),
        checked_int(F.col("version_introduced").cast("long")).alias("version_int"),
    )


# --- documents ------------------------------------------------------------------


def transfer_report_rows(results: DataFrame) -> DataFrame:
    """One row per transfer report of every SMS result, parent fields repeated."""
    return sms_transfer_reports(results).select("id", "inserted", "successful", "sms_configuration_id", "destination")


def prefixed_destinations(results: DataFrame) -> DataFrame:
    return sms_transfer_reports(results).select("id", text_prefix(F.col("destination")).alias("destination"))


def gateway_fields(gateways: DataFrame) -> DataFrame:
    doc = parse_document("entity", GATEWAY_SCHEMA)
    return gateways.select("id", doc["name"].alias("name"), doc["appId"].alias("app_id"))


def request_message_texts(requests: DataFrame) -> DataFrame:
    return request_texts(requests).withColumnRenamed("request_id", "id")


def scanned_results(results: DataFrame) -> DataFrame:
    """Stored result rows with their document's top-level fields and report count."""
    return _result_doc(results).select(
        "id",
        "inserted",
        "service_task_request_fk",
        F.col("doc.entityType").alias("entity_type"),
        F.col("doc.successful").alias("successful"),
        F.col("doc.error").alias("error"),
        F.json_array_length(F.col("doc.result.transferReports")).cast("int").alias("report_count"),
    )


# --- joins ----------------------------------------------------------------------


def reports_with_gateway(results: DataFrame, gateways: DataFrame) -> DataFrame:
    """Transfer reports joined to their gateway by UUID value (broadcast behind a size check)."""
    reports = sms_transfer_reports(results).select(
        "id", "destination", uuid_key(F.col("sms_configuration_id"), "smsConfigurationId").alias("gateway_key")
    )
    dim = gateway_dimension(gateways).select("gateway_key", "gateway_id", "sms_driver_name")
    return reports.join(bounded_broadcast(dim, built_from=(gateways,)), "gateway_key").select("id", "destination", "gateway_id", "sms_driver_name")


def gateways_with_tenant(gateways: DataFrame, tenants: DataFrame) -> DataFrame:
    """Gateways whose ``appId`` names a tenant, with the tenant's stored id and host name."""
    g = gateway_dimension(gateways)
    t = tenants.select(
        uuid_or_null(F.col("id")).alias("tenant_key"),
        F.col("id").alias("app_id"),
        parse_document("entity", TENANT_SCHEMA)["fqdn"].alias("fqdn"),
    )
    return g.join(bounded_broadcast(t, built_from=(tenants,)), g["app_key"] == t["tenant_key"]).select(
        "gateway_id", "sms_driver_name", "app_id", "fqdn"
    )


def results_with_request(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Every stored result joined to its request's message text; a shuffle join of two large tables."""
    texts = request_texts(requests)
    joined = results.join(texts, results["service_task_request_fk"] == texts["request_id"])
    return joined.select("id", "request_id", "messagetext")


# --- grouping, counting, ordering -----------------------------------------------


def results_by_type_and_status(results: DataFrame) -> DataFrame:
    """Row counts per (entity type, status text); NULL is a group of its own."""
    doc = _result_doc(results)
    return doc.groupBy(F.col("doc.entityType").alias("entity_type"), F.col("doc.successful").alias("successful")).agg(
        F.count(F.lit(1)).alias("n")
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows; an empty input gives 0."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def tenants_in_order(tenants: DataFrame) -> DataFrame:
    """Tenants by host name (binary order, NULLs last) then id, with their 1-based position."""
    fq = _tenant_fqdn(tenants)
    ordered = with_positions(fq, [F.asc_nulls_last("fqdn"), F.asc_nulls_last("id")])
    return ordered.select("position", "id", "fqdn")


def any_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows; no order is implied."""
    return df.limit(n)


# --- filters --------------------------------------------------------------------


def results_inside_day(results: DataFrame, day: _dt.date) -> DataFrame:
    return filter_day(results, day).select("id", "inserted")


def sms_results(results: DataFrame) -> DataFrame:
    doc = _result_doc(results)
    return doc.where(F.col("doc.entityType") == F.lit(SMS_RESULT_TYPE)).select("id", "inserted")


def tenants_in_scope(tenants: DataFrame, scopes: Sequence[str], excluded: Sequence[str]) -> DataFrame:
    """App rows kept by each tenant scope; one union branch per scope over the small tenant table."""
    fq = _tenant_fqdn(tenants)
    parts = [
        fq.where(tenant_predicate(F.col("fqdn"), t, excluded)).select(F.lit(t).alias("tenant"), "id", "fqdn")
        for t in scopes
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tenants_not_excluded(tenants: DataFrame, excluded: Sequence[str]) -> DataFrame:
    return filter_excluded(_tenant_fqdn(tenants), excluded)


def failed_results(results: DataFrame) -> DataFrame:
    doc = _result_doc(results).select("id", F.col("doc.successful").alias("successful"))
    return filter_failures(doc)


# --- shaping for the report table ----------------------------------------------


def results_as_text(results: DataFrame) -> DataFrame:
    return stringify(results.select("id", "inserted", "entity", "service_task_request_fk"))


def positional(df: DataFrame) -> DataFrame:
    return positional_columns(df)


def padded_text(df: DataFrame) -> DataFrame:
    """Text, positional names and NULL padding to the report width."""
    return null_pad(positional_columns(stringify(df)))


def text_with_header(df: DataFrame) -> DataFrame:
    """Text rows under positional names plus one row of the original names."""
    return with_header(positional_columns(stringify(df)), list(df.columns))


CONSTANT_WIDTH = 9


def constant_rows(spark: SparkSession, tenants: DataFrame) -> DataFrame:
    """Nine literal columns: one row without a table, and one per stored tenant row."""
    literals = [F.lit("a").alias(f"a{i}") for i in range(1, CONSTANT_WIDTH + 1)]
    alone = spark.range(1).select(F.lit("none").alias("src"), *literals)
    over_table = tenants.select(F.lit("app").alias("src"), *literals)
    return alone.unionByName(over_table)

