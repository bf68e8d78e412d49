import datetime as dt

import pytest
from pyspark.sql import functions as F

from relaydesk import jobs
from relaydesk.plans import delivery_history_sql as hsql
from relaydesk.plans import delivery_windows as windows
from relaydesk.plans import delivery_windows_sql as wsql

from conftest import as_multiset, data_dir, duck_for

EXCLUDED = jobs.STANDARD_SCOPE.excluded


def _deliveries_sql():
    return hsql.all_span_sql(EXCLUDED)


SLIDING_SQL = wsql.gateway_failure_sliding_sql(EXCLUDED)
SESSIONS_SQL = wsql.destination_sessions_sql(EXCLUDED)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sliding_windows_match_brute_force(spark, sf):
    folder = data_dir(sf)
    got = jobs.gateway_failure_sliding_job(spark, folder).collect()
    assert as_multiset(got) == as_multiset(duck_for(folder).sql(SLIDING_SQL).fetchall())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sessions_match_brute_force(spark, sf):
    folder = data_dir(sf)
    got = jobs.destination_sessions_job(spark, folder).collect()
    assert as_multiset(got) == as_multiset(duck_for(folder).sql(SESSIONS_SQL).fetchall())


def test_session_gap_boundary(spark):
    base = dt.datetime(2025, 3, 1, 10, 0, 0)
    times = [base, base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=59, seconds=59, microseconds=999999)]
    df = spark.createDataFrame([("+1", t) for t in times], "destination string, inserted_raw timestamp_ntz")
    rows = sorted(windows.destination_sessions(df).collect(), key=lambda r: r.session_start)
    # 10:30 is exactly 30 minutes after 10:00: a new session; 10:59:59.999999 joins it.
    assert [(r.session_start, r.deliveries) for r in rows] == [(times[0], 1), (times[1], 2)]
    assert rows[1].session_end == times[2] + dt.timedelta(minutes=30)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, sf):
    folder = data_dir(sf)
    got = {(r.fqdn, r.day): r.estimate for r in jobs.approx_distinct_destinations_job(spark, folder).collect()}
    exact = dict(
        ((f, d), c)
        for f, d, c in duck_for(folder)
        .sql(
            f"SELECT fqdn, CAST(inserted_raw AS DATE), count(DISTINCT destination) FROM ({_deliveries_sql()}) "
            "WHERE destination IS NOT NULL GROUP BY ALL"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    close = sum(abs(got[k] - c) <= 0.05 * c + 1 for k, c in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - c) <= 0.15 * c + 1 for k, c in exact.items())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_top_share_destinations_exact(spark, sf):
    folder = data_dir(sf)
    got = jobs.approx_top_destinations_job(spark, folder).collect()
    expected = duck_for(folder).sql(wsql.destinations_by_share_sql(EXCLUDED)).fetchall()
    assert as_multiset(got) == as_multiset(expected) and len(expected) > 0


def test_heavy_hitters_found_across_partitions(spark):
    # One value is 2% of all rows but spread thinly over many partitions.
    rows = [("hot" if i % 50 == 0 else f"v{i}",) for i in range(20000)]
    df = spark.createDataFrame(rows, "destination string").repartition(40)
    got = {r.destination: r.deliveries for r in windows.top_destinations_by_share(df, 0.01).collect()}
    assert got == {"hot": 400}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_rank_within_tolerance(spark, sf):
    folder = data_dir(sf)
    got = {r.gateway_id: r for r in jobs.approx_delivery_quantiles_job(spark, folder).collect()}
    hourly = (
        duck_for(folder)
        .sql(
            f"SELECT gateway_id, list(n ORDER BY n) FROM (SELECT gateway_id, date_trunc('hour', inserted_raw) h, "
            f"count(*) n FROM ({_deliveries_sql()}) GROUP BY ALL) GROUP BY gateway_id"
        )
        .fetchall()
    )
    assert set(got) == {g for g, _ in hourly}
    for g, counts in hourly:
        n = len(counts)
        for q, v in ((0.5, got[g].p50), (0.9, got[g].p90), (0.99, got[g].p99)):
            ranks = [i + 1 for i, c in enumerate(counts) if c == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sessions_stitched_across_midnight(spark):
    times = [
        dt.datetime(2025, 3, 1, 23, 50),
        dt.datetime(2025, 3, 2, 0, 10),
        dt.datetime(2025, 3, 2, 0, 39, 59),
        dt.datetime(2025, 3, 2, 1, 9, 59),
    ]
    df = spark.createDataFrame([("+1", t) for t in times], "destination string, inserted_raw timestamp_ntz")
    rows = windows.destination_sessions(df).collect()
    # 01:09:59 is exactly 30 minutes after 00:39:59, so it starts a second session.
    assert sorted((r.session_start, r.session_end, r.deliveries) for r in rows) == [
        (times[0], times[2] + dt.timedelta(minutes=30), 3),
        (times[3], times[3] + dt.timedelta(minutes=30), 1),
    ]
