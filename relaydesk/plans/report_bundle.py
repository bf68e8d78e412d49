"""Publish all four outputs of a day's SMS report in one job.

The day's deliveries are computed once and checkpointed to the shared working
folder; the count, summary, detail and failures are then derived from that
one materialised relation and each loaded into its own report table.  A part
whose result is empty fails its own load only and leaves that table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from relaydesk.plans import sms_report as report
from relaydesk.session import ensure_checkpoint_dir
from relaydesk.sources.report_sink import REPLACE, LoadCount, LoadRejected, export
from relaydesk.sources.tables import SourceTables

# Tags that name each part of the bundle, in publishing order.
COUNT_TAG = "0smscount"
SUMMARY_TAG = "1smssummary"
FAILURES_TAG = "2smsfailuresdetail"
DETAIL_TAG = "3smsdetail"
BUNDLE_TAGS = (COUNT_TAG, SUMMARY_TAG, FAILURES_TAG, DETAIL_TAG)


@dataclass(frozen=True)
class PartOutcome:
    tag: str
    table: str
    load: LoadCount | None
    error: str | None


def export_report_bundle(
    spark: SparkSession,
    tables: SourceTables,
    scope: report.Scope,
    destinations: dict[str, str],
    mode: str = REPLACE,
    header: bool = True,
) -> list[PartOutcome]:
    """Load each tagged output into ``destinations[tag]``; returns one outcome per part."""
    ensure_checkpoint_dir(spark)
    deliveries = report.sms_deliveries(tables, scope).checkpoint(eager=True)
    with_text = report.with_message_text(deliveries, tables, scope.excluded).checkpoint(eager=True)
    # The report table keeps no order, so the detail is loaded unsorted.
    parts = {
        COUNT_TAG: deliveries.agg(report.F.count(report.F.lit(1)).alias("count")),
        SUMMARY_TAG: report.summarise(deliveries),
        FAILURES_TAG: report.filter_failures(with_text),
        DETAIL_TAG: with_text,
    }
    outcomes = []
    for tag in BUNDLE_TAGS:
        if tag not in destinations:
            continue
        try:
            load = export(spark, parts[tag], destinations[tag], mode=mode, header=header)
            outcomes.append(PartOutcome(tag, destinations[tag], load, None))
        except LoadRejected as err:
            outcomes.append(PartOutcome(tag, destinations[tag], None, str(err)))
    return outcomes
