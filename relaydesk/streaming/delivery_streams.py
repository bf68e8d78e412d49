"""Structured Streaming jobs over the result table as it grows.

Results arrive as new Parquet files in a folder.  Each job reads that folder
as a stream, joins the static gateway and tenant tables (a stream-static join
against the small dimension, broadcast behind a size check) and keeps its
progress and state in a checkpoint folder on shared storage, so a stopped or
failed query restarts where it left off.

* ``summary_stream`` keeps the all-history hourly summary current, with no
  lateness limit: a result arriving days late still counts in its own hour.
  Each micro-batch's updated groups are upserted into a ``SummaryStore``
  under the batch id, so a batch replayed after a failure is applied once.
* ``summary_stream_watermarked`` finalises each hour two hours after the
  newest time seen, emits it once to an append-only table and releases its
  state; rows arriving later than that are dropped.
* ``dedup_stream`` passes each result id on once, whatever the delay, with
  the seen ids kept in the checkpointed state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from relaydesk.operators.filters import ALL_TENANTS
from relaydesk.functions.timeparts import utc_instant
from relaydesk.plans.sms_report import SUMMARY_KEYS, delivery_rows
from relaydesk.session import SCALE_SETTINGS
from relaydesk.sources.summary_store import REPLACE, SummaryStore
from relaydesk.sources.tables import RESULT, SCHEMAS, SourceTables

# Every task of a stream writes its part of the state for each batch, and reports on all parts to
# the driver.  The summaries' state has one counter per gateway, status and hour: few parts will do.
SUMMARY_STATE = {"spark.sql.shuffle.partitions": "24"}
# The ids of all results don't fit into the executors' heap for ever.
SEEN_IDS_STATE = {
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.streaming.stateStore.providerClass": SCALE_SETTINGS["spark.sql.streaming.stateStore.providerClass"],
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def result_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The result files under ``folder`` as a stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[RESULT]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def summary_stream(
    results: DataFrame, tables: SourceTables, excluded: Sequence[str], store: SummaryStore, checkpoint: str
) -> DataStreamWriter:
    """Hourly summary counts upserted into ``store`` after every micro-batch (not yet started).

    The running counts live in the streaming state; in update mode a batch
    carries the new totals of the groups it touched, which replace the stored
    ones.  Untouched groups stay as they are.
    """
    rows = delivery_rows(results, tables, ALL_TENANTS, excluded)
    counts = rows.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).cast("int").alias("sms_sent_counter"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"batch-{batch_id}", REPLACE)

    return counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)


def summary_stream_watermarked(
    results: DataFrame,
    tables: SourceTables,
    excluded: Sequence[str],
    out: str,
    checkpoint: str,
    allowance: str = "2 hours",
) -> DataStreamWriter:
    """Hourly summary emitted once per hour after ``allowance`` has passed, appended to Parquet at ``out``.

    The watermark is taken on the raw result time (as a UTC instant) before
    any filter, so every arriving result moves it forward; the hour is an
    event-time window, whose state Spark drops once the watermark passes its
    end.
    """
    watermarked = results.withColumn("event_time", utc_instant(F.col("inserted"))).withWatermark("event_time", allowance)
    rows = delivery_rows(watermarked, tables, ALL_TENANTS, excluded, carry=["event_time"])
    # The hour is grouped twice: as the event-time window Spark tracks, and as
    # the zoneless hour the report shows; the second adds no groups.
    hourly = rows.groupBy(
        F.window("event_time", "1 hour").alias("w"), "hoursent", "successful", "fqdn", "sms_driver_name"
    ).agg(F.count(F.lit(1)).cast("int").alias("sms_sent_counter"))
    shaped = hourly.select("successful", "fqdn", "sms_driver_name", "hoursent", "sms_sent_counter")
    return shaped.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option(
        "path", out
    )



def dedup_stream(results: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Each result id passed on once, appended to Parquet at ``out``; seen ids kept in the checkpoint.

    Without a time limit the state holds every id seen; a large deployment
    should run it on the RocksDB state store provider.
    """
    return (
        results.dropDuplicates(["id"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )


def run_to_end(writer: DataStreamWriter, settings: Mapping[str, str] | None = None) -> None:
    """Process everything available now in as many micro-batches as the source allows, then stop.

    ``settings`` hold for this stream only, over those of the session.  A
    restarted stream keeps the number of partitions of its checkpoint.
    """
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in settings or {}}
    try:
        for name, value in (settings or {}).items():
            conf.set(name, value)
        query = writer.trigger(availableNow=True).start()  # takes over the settings of this moment
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
