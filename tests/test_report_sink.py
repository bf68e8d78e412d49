import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from relaydesk import jobs
from relaydesk.operators.shaping import report_column_names
from relaydesk.plans import sms_report as report
from relaydesk.plans.report_bundle import BUNDLE_TAGS, SUMMARY_TAG, export_report_bundle
from relaydesk.sources.report_sink import APPEND, REPLACE, LoadRejected, checked_load, export, report_table_create
from relaydesk.sources.tables import REPORT, SourceTables, read_table

from conftest import as_multiset, data_dir

FOLDER = "sf0.001"


def _fresh_table(spark, scratch_dir, seed=True):
    db = f"reports_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    table = f"{db}.public_report"
    report_table_create(spark, table, location=f"{scratch_dir}/{db}/public_report")
    if seed:
        read_table(spark, data_dir(FOLDER), REPORT).select(*report_column_names()).write.insertInto(table)
    return table


def _rows(spark, table):
    return as_multiset(spark.table(table).collect())


def _summary(spark):
    return jobs.sms_summary_job(spark, data_dir(FOLDER))


def _text_rows(df):
    out = []
    for r in df.collect():
        cells = [None if v is None else (v.strftime("%Y-%m-%d %H:%M:%S") if isinstance(v, dt.datetime) else str(v)) for v in r]
        out.append(tuple(cells + [None] * (9 - len(cells))))
    return out


def test_replace_with_header_publishes_text_rows(spark, scratch_dir):
    table = _fresh_table(spark, scratch_dir)
    summary = _summary(spark)
    load = export(spark, summary, table, mode=REPLACE, header=True)
    header = tuple(summary.columns + [None] * 4)
    expected = [header] + _text_rows(summary)
    assert _rows(spark, table) == as_multiset(expected)
    assert (load.columns, load.rows_loaded, load.data_rows) == (5, len(expected), len(expected) - 1)


def test_replace_is_idempotent_and_append_duplicates(spark, scratch_dir):
    table = _fresh_table(spark, scratch_dir)
    for _ in range(2):
        export(spark, _summary(spark), table, mode=REPLACE, header=True)
    once = spark.table(table).collect()
    export(spark, _summary(spark), table, mode=APPEND, header=True)
    assert _rows(spark, table) == as_multiset(once + once)


def test_rejected_and_failed_loads_keep_the_old_rows(spark, scratch_dir):
    table = _fresh_table(spark, scratch_dir)
    before = _rows(spark, table)
    tables = SourceTables.from_parquet(spark, data_dir(FOLDER))
    empty = report.sms_summary(tables, report.Scope(day="2025-02-01", excluded=jobs.STANDARD_SCOPE.excluded))
    with pytest.raises(LoadRejected):
        export(spark, empty, table, mode=REPLACE, header=True)
    too_wide = spark.range(3).select(*[F.lit("x").alias(f"c{i}") for i in range(10)])
    with pytest.raises(LoadRejected):
        export(spark, too_wide, table, mode=REPLACE)
    # A task fails after producing some rows: nothing is published.
    summary = _summary(spark).withColumn("_n", F.monotonically_increasing_id())
    failing = summary.where(
        F.when(F.col("_n") == 3, F.raise_error(F.lit("task failed"))).otherwise(F.lit(True))
    ).drop("_n")
    with pytest.raises(Exception, match="task failed"):
        export(spark, failing, table, mode=REPLACE, header=True)
    with pytest.raises(Exception, match="task failed"):
        export(spark, failing, table, mode=APPEND, header=True)
    assert _rows(spark, table) == before


def test_missing_destination_is_rejected_and_not_created(spark):
    missing = f"reports_{uuid.uuid4().hex[:10]}.public_report"
    with pytest.raises(LoadRejected):
        export(spark, _summary(spark), missing)
    assert not spark.catalog.tableExists(missing)
    with pytest.raises(LoadRejected):
        checked_load(spark, _summary(spark), missing)


def test_widest_constant_row_loads(spark, scratch_dir):
    table = _fresh_table(spark, scratch_dir, seed=False)
    nine = spark.range(1).select(*[F.lit("a").alias(f"a{i}") for i in range(1, 10)])
    load = export(spark, nine, table, mode=REPLACE, header=True)
    assert _rows(spark, table) == as_multiset([tuple(f"a{i}" for i in range(1, 10)), tuple("a" * 9)])
    assert (load.columns, load.rows_loaded) == (9, 2)


def test_bundle_publishes_each_output(spark, scratch_dir):
    tables = SourceTables.from_parquet(spark, data_dir(FOLDER))
    destinations = {tag: _fresh_table(spark, scratch_dir) for tag in BUNDLE_TAGS}
    outcomes = export_report_bundle(spark, tables, jobs.STANDARD_SCOPE, destinations)
    assert all(o.error is None for o in outcomes)
    summary_rows = spark.table(destinations[SUMMARY_TAG]).count()
    assert summary_rows == _summary(spark).count() + 1


def test_model_training_still_works_after_a_load(spark, scratch_dir):
    from relaydesk.plans import delivery_models as models

    table = _fresh_table(spark, scratch_dir)
    export(spark, _summary(spark), table, mode=REPLACE, header=True)
    deliveries = report.all_span_deliveries(SourceTables.from_parquet(spark, data_dir("odd")), "all", ())
    assert models.failure_model(deliveries, jobs.MODEL_CUTOFF).count() > 0
