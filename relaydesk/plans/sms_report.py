"""The daily SMS delivery report.

One base relation, ``sms_deliveries`` — one row per transfer report of the
day's SMS results, with its gateway and tenant — feeds four outputs: the
delivery count, the hourly summary, the detail with message text and the
failures.  The plan for the base relation is:

    scan results (day bounds pushed to Parquet)
      -> parse each document once
      -> keep SMS results
      -> explode the transfer-report array once
      -> join the (gateway x tenant) dimension, broadcast behind a size check
      -> derive rounded time and hour bucket from the raw time in one select

Only the detail outputs join the large request table, and they do it last.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaydesk.functions.documents import RESULT_SCHEMA, SMS_RESULT_TYPE, TRANSFER_REPORT_SCHEMA, parse_document
from relaydesk.functions.timeparts import hour_bucket, param_default, round_second, target_date
from relaydesk.operators.filters import ALL_TENANTS, day_predicate, filter_excluded, filter_failures
from relaydesk.operators.joins import join_gateway, join_request, scoped_gateways
from relaydesk.sources.tables import SourceTables

DELIVERY_COLUMNS = [
    "fqdn",
    "sms_driver_name",
    "inserted",
    "hoursent",
    "destination",
    "successful",
    "error",
    "service_task_request_fk",
]
DETAIL_COLUMNS = [c for c in DELIVERY_COLUMNS if c != "service_task_request_fk"] + ["messagetext"]
SUMMARY_KEYS = ["successful", "fqdn", "sms_driver_name", "hoursent"]


@dataclass(frozen=True)
class Scope:
    """Which deliveries a report covers: one day, one tenant or all, and exclusions.

    ``day`` and ``tenant`` accept the unset forms of a stored report (None or
    text starting with '@'): the day then means today and the tenant 'all'.
    """

    day: _dt.date | str | None = None
    tenant: str | None = ALL_TENANTS
    excluded: Sequence[str] = field(default_factory=tuple)

    @property
    def resolved_day(self) -> _dt.date:
        return target_date(self.day)

    @property
    def resolved_tenant(self) -> str:
        return param_default(self.tenant, ALL_TENANTS)


def sms_transfer_reports(results: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per transfer-report element of each SMS result, every day.

    The document is parsed once and the array exploded once, so n elements
    give n rows, with their ``position`` in the array; an element that is not
    an object gives a row of NULLs, also if it is text that holds an object.
    A missing, null or empty array gives none.
    """
    # Exploding a one-element array makes the parse a generator output, which
    # later filters cannot be pushed beneath; otherwise the optimizer would
    # copy the JSON parse into each pushed predicate and parse every row thrice.
    carried = list(carry)
    parsed = results.select(
        "id",
        "inserted",
        "service_task_request_fk",
        *carried,
        _text_elements(F.col("entity")).alias("text_elements"),
        F.explode(F.array(parse_document("entity", RESULT_SCHEMA))).alias("doc"),
    )
    sms = parsed.where(F.col("doc.entityType") == F.lit(SMS_RESULT_TYPE))
    exploded = sms.select(
        "id",
        "inserted",
        "service_task_request_fk",
        *carried,
        F.col("doc.successful").alias("successful"),
        F.col("doc.error").alias("error"),
        F.col("doc.attempt").alias("attempt"),
        "text_elements",
        F.posexplode(F.col("doc.result.transferReports")).alias("position", "element"),
    )
    element = F.when(F.col("text_elements").isNull() | ~F.get("text_elements", "position"), F.col("element"))
    # Parsed under a generator as well, for the reason given above.
    read = exploded.select("*", F.explode(F.array(F.from_json(element, TRANSFER_REPORT_SCHEMA))).alias("tr"))
    return read.select(
        "id",
        "inserted",
        "service_task_request_fk",
        *carried,
        "successful",
        "error",
        "attempt",
        F.col("tr.smsConfigurationId").alias("sms_configuration_id"),
        F.col("tr.destination").alias("destination"),
        F.col("tr.status").alias("transfer_status"),
        "position",
    )


def _text_elements(entity):
    """Which transfer reports are JSON text instead of objects; NULL if the document cannot hold such text.

    The parsed document no longer tells text from objects.  An object written
    as text has its first quote escaped, so all other documents are spared
    the second reading.
    """
    reports = F.try_variant_get(F.try_parse_json(entity), "$.result.transferReports", "array<variant>")
    is_text = F.transform(reports, lambda report: F.schema_of_variant(report) == F.lit("STRING"))
    return F.when(entity.rlike(r'\{\s*\\"'), is_text)


def text_prefix(col):
    """An apostrophe before the value so spreadsheets keep it as text; NULL stays NULL."""
    return F.concat(F.lit("'"), col)


def delivery_rows(
    results: DataFrame, tables: SourceTables, tenant: str, excluded: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Transfer reports of ``results`` joined to gateway and tenant, with derived times.

    Besides the report columns it keeps the result ``id``, the gateway's stored
    ``gateway_id``, the unrounded ``inserted_raw``, the transfer report's own
    ``transfer_status`` and ``position`` and the result's ``attempt`` for analyses that need them;
    Catalyst prunes them from plans that do not.  Columns named in ``carry``
    are passed through from ``results`` unchanged.
    """
    reports = sms_transfer_reports(results, carry)
    dim = scoped_gateways(tables.gateways, tables.tenants, tenant, excluded)
    joined = join_gateway(reports, dim, dim_sources=(tables.gateways, tables.tenants))
    # Both derived times read the raw time, so they come from one select.
    return joined.select(
        "fqdn",
        "sms_driver_name",
        round_second("inserted").alias("inserted"),
        hour_bucket("inserted").alias("hoursent"),
        text_prefix(F.col("destination")).alias("destination"),
        "successful",
        "error",
        "service_task_request_fk",
        "id",
        "gateway_id",
        F.col("inserted").alias("inserted_raw"),
        "transfer_status",
        "attempt",
        "position",
        *carry,
    )


def sms_deliveries(tables: SourceTables, scope: Scope) -> DataFrame:
    """The day's SMS transfer reports with tenant host name and gateway name."""
    day_results = tables.results.where(day_predicate(F.col("inserted"), scope.resolved_day))
    rows = delivery_rows(day_results, tables, scope.resolved_tenant, scope.excluded)
    return rows.select(*DELIVERY_COLUMNS)


def all_span_deliveries(tables: SourceTables, tenant: str = ALL_TENANTS, excluded: Sequence[str] = ()) -> DataFrame:
    """Deliveries of every stored result, with no day bounds: midnights count too.

    Same rows and columns as ``sms_deliveries`` over the whole history, plus
    ``id``, ``gateway_id`` and ``inserted_raw``.
    """
    return delivery_rows(tables.results, tables, tenant, excluded)


def sms_count(tables: SourceTables, scope: Scope) -> DataFrame:
    """Number of deliveries in scope, failed ones included; empty gives 0."""
    return sms_deliveries(tables, scope).agg(F.count(F.lit(1)).alias("count"))


def summarise(deliveries: DataFrame) -> DataFrame:
    """Deliveries per status, tenant, gateway name and hour, sorted, NULLs last.

    Partial counts are taken before the shuffle, so a hot gateway costs one
    row per task, not one per delivery.
    """
    counted = deliveries.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).cast("int").alias("sms_sent_counter"))
    return counted.orderBy(*[F.asc_nulls_last(k) for k in SUMMARY_KEYS])


def sms_summary(tables: SourceTables, scope: Scope) -> DataFrame:
    """The report's live output: the hourly delivery summary for one day."""
    return summarise(sms_deliveries(tables, scope))


def with_message_text(deliveries: DataFrame, tables: SourceTables, excluded: Sequence[str]) -> DataFrame:
    """Deliveries of tenants allowed to show message text, with that text."""
    visible = filter_excluded(deliveries, excluded)
    return join_request(visible, tables.requests).select(*DETAIL_COLUMNS)


def sort_detail(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("fqdn"), F.asc_nulls_last("inserted"))


def sms_detail(tables: SourceTables, scope: Scope) -> DataFrame:
    """Each delivery of the day with its message text, excluded tenants never shown."""
    return sort_detail(with_message_text(sms_deliveries(tables, scope), tables, scope.excluded))


def sms_failures(tables: SourceTables, scope: Scope) -> DataFrame:
    """The day's unsuccessful deliveries with message text."""
    return sort_detail(filter_failures(with_message_text(sms_deliveries(tables, scope), tables, scope.excluded)))


def sms_detail_for_tenants(tables: SourceTables, day, tenants: Sequence[str], excluded: Sequence[str]) -> DataFrame:
    """The detail of several tenants, each named on its own, from one read of the results.

    Equal to the union of ``sms_detail`` with each tenant as the scope: a
    named tenant's rows, never those of an excluded tenant.  Sorted by host
    name then rounded time, so each tenant's rows are in detail order.
    """
    scope = Scope(day=day, tenant=ALL_TENANTS, excluded=())
    day_results = tables.results.where(day_predicate(F.col("inserted"), scope.resolved_day))
    rows = delivery_rows(day_results, tables, ALL_TENANTS, ()).where(F.col("fqdn").isin(list(dict.fromkeys(tenants))))
    return sort_detail(with_message_text(rows.select(*DELIVERY_COLUMNS), tables, excluded))


APP_LISTING_COLUMNS = ["id", "entity", "version_introduced", "version_number", "app_version_fk", "app_release_fk"]


def app_listing(tenants: DataFrame, n: int = 20) -> DataFrame:
    """Six columns of up to ``n`` tenants, raw JSON included; no order implied."""
    return tenants.select(*APP_LISTING_COLUMNS).limit(n)
