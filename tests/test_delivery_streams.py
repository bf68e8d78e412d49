"""How streams keep their state, and how their batches are stored."""

import json

from pyspark.sql import functions as F

from relaydesk.plans.summary_maintenance import SUMMARY_SCHEMA, summary_store
from relaydesk.plans.sms_report import SUMMARY_KEYS
from relaydesk.sources.summary_store import REPLACE
from relaydesk.streaming.delivery_streams import run_to_end


def summary_files(spark, folder):
    rows = [("true", f"host{i}", "driver", None, i) for i in range(40)]
    spark.createDataFrame(rows, SUMMARY_SCHEMA).coalesce(1).write.parquet(folder)
    return spark.readStream.schema(SUMMARY_SCHEMA).parquet(folder)


def test_a_batch_is_computed_once_to_be_stored(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    groups = summary_files(spark, f"{tmp_path}/in").groupBy(*SUMMARY_KEYS).agg(F.count("*").cast("int").alias("sms_sent_counter"))
    stream = groups.mapInArrow(count, SUMMARY_SCHEMA)
    store = summary_store(spark, f"{tmp_path}/summary")
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", f"{tmp_path}/checkpoint")
    run_to_end(writer.foreachBatch(lambda batch, n: store.apply(batch, f"batch-{n}", REPLACE) and None))
    assert store.current().count() == 40
    assert computed.value == 40


def test_settings_hold_for_the_stream_only(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    counts = summary_files(spark, f"{tmp_path}/in").groupBy("fqdn").agg(F.count("*").alias("n"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", f"{tmp_path}/checkpoint")
    run_to_end(writer.foreachBatch(lambda batch, _: batch.count() and None), {"spark.sql.shuffle.partitions": "3"})
    settings = json.loads((tmp_path / "checkpoint/offsets/0").read_text().splitlines()[1])["conf"]
    assert settings["spark.sql.shuffle.partitions"] == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
