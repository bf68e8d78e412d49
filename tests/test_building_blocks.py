import datetime as dt

import pytest
from pyspark.sql import functions as F

from relaydesk import jobs
from relaydesk.functions.keys import uuid_key
from relaydesk.operators.ordering import with_positions
from relaydesk.plans import building_blocks as blocks
from relaydesk.plans import building_blocks_sql as sql

from conftest import as_multiset, data_dir, duck_for

DAY, EXCLUDED = jobs.REPORT_DAY, jobs.STANDARD_SCOPE.excluded

CASES = {
    "uuid_key": (jobs.uuid_key_job, sql.UUID_KEY_SQL),
    "text_prefix": (jobs.text_prefix_job, sql.TEXT_PREFIX_SQL),
    "param_default": (jobs.param_default_job, sql.PARAM_DEFAULT_SQL),
    "target_date": (jobs.target_date_job, sql.TARGET_DATE_SQL),
    "day_bounds": (jobs.day_bounds_job, sql.DAY_BOUNDS_SQL),
    "round_second": (jobs.round_second_job, sql.ROUND_SECOND_SQL),
    "hour_bucket": (jobs.hour_bucket_job, sql.HOUR_BUCKET_SQL),
    "scalar_cast": (jobs.scalar_cast_job, sql.SCALAR_CAST_SQL),
    "json_explode": (jobs.json_explode_job, sql.JSON_EXPLODE_SQL),
    "json_text": (jobs.json_text_job, sql.JSON_TEXT_SQL),
    "json_path": (jobs.json_path_job, sql.JSON_PATH_SQL),
    "join_gateway": (jobs.join_gateway_job, sql.JOIN_GATEWAY_SQL),
    "join_tenant": (jobs.join_tenant_job, sql.JOIN_TENANT_SQL),
    "join_request": (jobs.join_request_job, sql.JOIN_REQUEST_SQL),
    "group_count": (jobs.group_count_job, sql.GROUP_COUNT_SQL),
    "global_count": (jobs.global_count_job, sql.GLOBAL_COUNT_SQL),
    "sort": (jobs.sort_job, sql.SORT_SQL),
    "table_scan": (jobs.table_scan_job, sql.TABLE_SCAN_SQL),
    "filter_day": (jobs.filter_day_job, sql.FILTER_DAY_SQL),
    "filter_entity_type": (jobs.filter_entity_type_job, sql.FILTER_ENTITY_TYPE_SQL),
    "filter_tenant": (jobs.filter_tenant_job, sql.FILTER_TENANT_SQL),
    "filter_excluded": (jobs.filter_excluded_job, sql.FILTER_EXCLUDED_SQL),
    "filter_failures": (jobs.filter_failures_job, sql.FILTER_FAILURES_SQL),
    "stringify": (jobs.stringify_job, sql.STRINGIFY_SQL),
    "constant_row": (jobs.constant_row_job, sql.CONSTANT_ROW_SQL),
    "positional_columns": (jobs.positional_columns_job, sql.positional_columns_sql(DAY, EXCLUDED)),
    "null_pad": (jobs.null_pad_job, sql.null_pad_sql(DAY, EXCLUDED)),
    "header_row": (jobs.header_row_job, sql.header_row_sql(DAY, EXCLUDED)),
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_block_matches_expected_sql(spark, sf, name):
    folder = data_dir(sf)
    fn, oracle = CASES[name]
    got = fn(spark, folder).collect()
    expected = duck_for(folder).sql(oracle).fetchall()
    assert as_multiset(got) == as_multiset(expected)


def test_sort_returns_rows_in_position_order(spark):
    rows = jobs.sort_job(spark, data_dir("odd")).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_positions_cross_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    rows = with_positions(df, [F.asc("v")]).collect()
    assert [(r.position, r.v) for r in rows] == [(i + 1, i) for i in range(5000)]


def test_limit_takes_stored_rows(spark):
    folder = data_dir("sf0.001")
    got = jobs.limit_job(spark, folder).collect()
    stored = {tuple(r) for r in duck_for(folder).sql("SELECT id, inserted FROM service_task_result").fetchall()}
    assert len(got) == 20 and all(tuple(r) in stored for r in got)


def test_uuid_key_forms_and_errors(spark):
    # Made-up keys in each accepted spelling, and one malformed.
    forms = [
        "0f8fad5b-d9cb-469f-a165-70867728950e",
        "0F8FAD5B-D9CB-469F-A165-70867728950E",
        "{0f8fad5b-d9cb-469f-a165-70867728950e}",
        "0f8fad5bd9cb469fa16570867728950e",
        None,
    ]
    df = spark.createDataFrame([(f,) for f in forms], "k string")
    once = df.select(uuid_key(F.col("k")).alias("k"))
    twice = once.select(uuid_key(F.col("k")).alias("k"))
    assert [r.k for r in once.collect()] == ["0f8fad5b-d9cb-469f-a165-70867728950e"] * 4 + [None]
    assert once.collect() == twice.collect()
    bad = spark.createDataFrame([(" 0f8fad5b-d9cb-469f-a165-70867728950e",)], "k string")
    with pytest.raises(Exception, match="malformed UUID"):
        bad.select(uuid_key(F.col("k"))).collect()


def test_integer_overflow_is_an_error(spark):
    df = spark.createDataFrame([(1, 2**31)], "a int, b long")
    with pytest.raises(Exception, match="integer overflow"):
        df.select(blocks.checked_int(F.col("b"))).collect()


def test_round_and_hour_edges(spark):
    times = ["2025-03-14 23:59:59.5", "2025-03-14 10:59:59.6", "2025-03-09 02:30:00.499999"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(times)], "id string, t string").select(
        "id", F.col("t").cast("timestamp_ntz").alias("inserted")
    )
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        r = {x.id: x for x in blocks.rounded_times(df).collect()}
        h = {x.id: x for x in blocks.hour_buckets(df).collect()}
        assert r["0"].rounded == dt.datetime(2025, 3, 15, 0, 0, 0)
        assert r["1"].rounded == dt.datetime(2025, 3, 14, 11, 0, 0)
        assert h["1"].hoursent == dt.datetime(2025, 3, 14, 10, 0, 0)
        assert h["2"].hoursent == dt.datetime(2025, 3, 9, 2, 0, 0)
    spark.conf.unset("spark.sql.session.timeZone")


def test_empty_relation_counts_zero(spark):
    results = jobs._results(spark, data_dir("sf0.001"))
    empty = blocks.results_inside_day(results, dt.date(2025, 2, 1))
    assert blocks.row_count(empty).collect()[0]["count"] == 0


def test_broadcast_only_within_the_row_bound(spark):
    from relaydesk.operators.joins import bounded_broadcast

    def uses_broadcast(df):
        return "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small, big = spark.range(10), spark.range(100)
        dim = small.join(small.withColumnRenamed("id", "other"), F.col("id") == F.col("other"))
        # Bounded by the product of its sources (10 x 10 rows), so hinted without counting it.
        assert uses_broadcast(big.join(bounded_broadcast(dim, 100, built_from=(small, small)), "id"))
        # Sources over the bound: the relation itself is counted, and it fits.
        assert uses_broadcast(big.join(bounded_broadcast(dim, 50, built_from=(small, small)), "id"))
        # Over the bound: left to a shuffle join.
        assert not uses_broadcast(small.join(bounded_broadcast(big, 50), "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
