import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from relaydesk import jobs
from relaydesk.plans import delivery_history_sql as hsql
from relaydesk.plans import sms_report_sql
from relaydesk.plans import summary_maintenance as maintenance
from relaydesk.sources import summary_store
from relaydesk.sources.tables import SourceTables

from conftest import as_multiset, data_dir, duck_for

EXCLUDED = jobs.STANDARD_SCOPE.excluded
FIRST, LAST = jobs.HISTORY_FIRST_DAY, jobs.HISTORY_LAST_DAY


def _expected_backfill(folder):
    con = duck_for(folder)
    rows = []
    d = FIRST
    while d <= LAST:
        rows += [(d, *r) for r in con.sql(sms_report_sql.summary_sql(d, EXCLUDED)).fetchall()]
        d += dt.timedelta(days=1)
    return rows


def test_backfill_matches_daily_summaries_and_restarts(spark, scratch_dir):
    folder = data_dir("odd")
    tables = SourceTables.from_parquet(spark, folder)
    out = f"{scratch_dir}/daily"
    expected = _expected_backfill(folder)
    # A first run stopped after ten days.
    maintenance.backfill_daily_summaries(spark, tables, FIRST, dt.date(2025, 3, 10), out, EXCLUDED, days_per_job=4)
    # A half-written later day with no finished mark: the restart redoes it.
    bogus = spark.createDataFrame(
        [("true", "x", "y", dt.datetime(2025, 3, 12, 1), 999)], maintenance.SUMMARY_SCHEMA
    )
    bogus.write.mode("append").parquet(f"{out}/data/day=2025-03-12")
    got = maintenance.backfill_daily_summaries(spark, tables, FIRST, LAST, out, EXCLUDED, days_per_job=4).collect()
    assert as_multiset(got) == as_multiset(expected)
    again = maintenance.backfill_daily_summaries(spark, tables, FIRST, LAST, out, EXCLUDED).collect()
    assert as_multiset(again) == as_multiset(expected)


def test_backfill_job_one_pass(spark):
    folder = data_dir("sf0.001")
    got = jobs.sms_daily_backfill_job(spark, folder).collect()
    assert as_multiset(got) == as_multiset(_expected_backfill(folder))


def test_merge_adds_batches_once(spark, scratch_dir):
    folder = data_dir("odd")
    tables = SourceTables.from_parquet(spark, folder)
    results = tables.results.withColumn("_h", F.abs(F.hash("id")) % 3)
    root = f"{scratch_dir}/store"
    for b in range(3):
        batch = results.where(F.col("_h") == b).drop("_h")
        assert maintenance.merge_results(spark, root, batch, tables, EXCLUDED, f"b{b}")
    assert not maintenance.merge_results(spark, root, results.drop("_h"), tables, EXCLUDED, "b1")
    got = maintenance.summary_store(spark, root).current().collect()
    expected = duck_for(folder).sql(hsql.summary_all_days_sql(EXCLUDED)).fetchall()
    assert as_multiset(got) == as_multiset(expected)


def test_written_deliveries_feed_the_history_analyses(spark, scratch_dir):
    from relaydesk.plans import delivery_history as history
    from relaydesk.plans import deliveries_table
    from relaydesk.plans import sms_report as report

    folder = data_dir("odd")
    tables = SourceTables.from_parquet(spark, folder)
    out = f"{scratch_dir}/deliveries"
    deliveries_table.write_deliveries(tables, out, EXCLUDED)
    # Refreshing a few days replaces only their partitions.
    deliveries_table.write_deliveries(tables, out, EXCLUDED, dt.date(2025, 3, 10), dt.date(2025, 3, 12))
    stored = deliveries_table.read_deliveries(spark, out)
    live = report.all_span_deliveries(tables, "all", EXCLUDED)
    cols = deliveries_table.DELIVERY_TABLE_COLUMNS
    assert as_multiset(stored.select(*cols).collect()) == as_multiset(live.select(*cols).collect())
    assert as_multiset(history.tenant_daily_totals(stored).collect()) == as_multiset(
        history.tenant_daily_totals(live).collect()
    )


def hour(day, n=1, hour=5):
    return ("true", "tenant", None, day and dt.datetime(2025, 3, day, hour), n)


def test_a_batch_rewrites_only_the_days_it_touches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(summary_store, "BATCHES_PER_PERIOD", 2)
    store = maintenance.summary_store(spark, f"{scratch_dir}/store")
    batches = [[hour(1), hour(2)], [hour(2, 5), hour(None, 3)], [hour(3)], [], [hour(1, 1, 9), hour(None, 1)]]
    for n, rows in enumerate(batches):
        assert store.apply(spark.createDataFrame(rows, maintenance.SUMMARY_SCHEMA), f"b{n}")
        assert not store.apply(spark.createDataFrame(rows, maintenance.SUMMARY_SCHEMA), f"b{n}")
    expected = [hour(1), hour(1, 1, 9), hour(2, 6), hour(3), hour(None, 4)]
    assert as_multiset(store.current().collect()) == as_multiset(expected)
    written = sorted(os.listdir(f"{scratch_dir}/store/versions"))
    days = [sorted(d for d in os.listdir(f"{scratch_dir}/store/versions/{v}") if d.startswith("day=")) for v in written]
    assert days == [["day=2025-03-01", "day=2025-03-02"], ["day=2025-03-02", "day=none"], ["day=2025-03-03"], [], ["day=2025-03-01", "day=none"]]
    assert sorted(os.listdir(f"{scratch_dir}/store/ledger")) == ["000000", "000001", "000002"]


def test_a_damaged_ledger_is_no_empty_summary(spark, scratch_dir):
    store = maintenance.summary_store(spark, f"{scratch_dir}/store")
    store.apply(spark.createDataFrame([hour(1)], maintenance.SUMMARY_SCHEMA), "b0")
    folder = f"{scratch_dir}/store/ledger/000000"
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(f"{folder}/{name}", "wb") as file:
                file.write(b"deliberately damaged for the test")
            if os.path.exists(f"{folder}/.{name}.crc"):
                os.remove(f"{folder}/.{name}.crc")
    with pytest.raises(Exception):
        store.current()
