import datetime as dt

import pytest

from relaydesk import jobs
from relaydesk.plans import failure_runs as runs
from relaydesk.plans import failure_runs_sql as sql

from conftest import as_multiset, data_dir, duck_for

COLUMNS = (
    "id string, gateway_id string, destination string, successful string, inserted_raw timestamp_ntz, "
    "sms_driver_name string, fqdn string"
)


def at(hour, minute=0):
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=hour, minutes=minute)


def deliveries(spark, outcomes, gateway="g", number="'+27 1"):
    """Deliveries of one gateway from (time, status) pairs, ids in the order given."""
    rows = [(f"r{n:03}", gateway, number, status, time, "bulk", "a.test") for n, (time, status) in enumerate(outcomes)]
    return spark.createDataFrame(rows, COLUMNS)


def outages(df, **options):
    rows = runs.gateway_outages(df, **options).orderBy("outage_start").collect()
    return [(r.first_result_id, r.outage_start, r.outage_end, r.failures, r.recovered_at) for r in rows]


def test_an_outage_goes_on_over_hours_and_midnight(spark):
    df = deliveries(spark, [(at(21), "true"), (at(22), "false"), (at(26), "TRUE"), (at(26, 5), ""), (at(50), "false"), (at(51), "true")])
    assert outages(df) == [("r001", at(22), at(50), 4, at(51))]


def test_success_between_hours_ends_an_outage(spark):
    fails = [(at(1, m), "false") for m in (50, 55)]
    df = deliveries(spark, [*fails, (at(2), "true"), (at(3), "false"), (at(3, 1), "false")])
    assert outages(df) == []
    assert [o[3] for o in outages(df, least_failures=2)] == [2, 2]


def test_runs_inside_one_hour_and_an_open_end(spark):
    df = deliveries(spark, [(at(1, m), s) for m, s in enumerate("false false false true false false false true false false false".split())])
    assert [(o[0], o[3], o[4]) for o in outages(df)] == [("r000", 3, at(1, 3)), ("r004", 3, at(1, 7)), ("r008", 3, None)]


def test_copies_and_missing_values_count_for_nothing_and_ties_go_by_id(spark):
    base = deliveries(spark, [(at(1), "false"), (at(1), "true"), (at(1), "false"), (at(1), None), (None, "true"), (at(1), "false"), (at(4), "false")])
    df = base.union(base).union(base.where("id = 'r000'"))
    assert outages(df) == [("r002", at(1), at(4), 3, None)]


def test_no_deliveries_no_runs(spark):
    empty = deliveries(spark, [(at(1), "true")]).limit(0)
    assert runs.gateway_outages(empty).count() == runs.unreachable_numbers(empty).count() == 0


def test_number_failing_since_its_last_success(spark):
    rows = [
        ("a", "g1", "'+27 82", "false", at(1)),
        ("b", "g1", "'2782", "true", at(30)),
        ("c", "g1", "'+27 82", "false", at(30)),
        ("c", "g2", "'+2782", "false", at(30)),  # a second report of the same result
        ("d", "g1", "'27-82", "TRUE", at(60)),
        ("e", "g1", "'2782", "false", at(90)),
        ("e", "g1", "'2782", "false", at(90)),  # a stored copy
        ("f", "g1", "'99", "false", at(1)),
        ("g", "g1", "'99", "false", at(2)),
        ("h", "g3", "'99", "false", at(26)),
        ("i", "g1", "'77", "false", at(1)),
        ("j", "g1", "'77", "false", at(2)),
        ("k", "g1", "'77", "false", at(3)),
        ("l", "g1", "'77", "true", at(4)),
        *[(f"n{n}", "g1", d, "false", at(n)) for n, d in enumerate(["'", None, "'abc"] * 3)],
    ]
    df = spark.createDataFrame([(*r, "bulk", "a.test") for r in rows], COLUMNS)
    assert as_multiset(runs.unreachable_numbers(df).collect()) == as_multiset(
        [("2782", 3, at(30), at(30), 2), ("99", 3, at(1), None, 2)]
    )


def test_odd_rows_of_unreachable_numbers(spark):
    # Made up for the test: copies that differ, and results without an id or a gateway.
    rows = [
        ("a", "g1", "'1", "true", at(1)),
        ("a", "g2", "'1", "false", at(2)),  # one failed copy makes the result a failure, at its first time
        ("b", "g3", "'1", "false", at(3)),
        (None, "g3", "'1", "false", at(4)),
        (None, None, "'1", "false", at(5)),  # results without an id count as one a day
        ("c", None, "'2", "false", at(1)),
        ("d", None, "'2", "false", at(1)),
        ("e", None, "'2", "false", at(30)),
        (None, "g1", "'3", "true", at(1)),
        ("f", "g1", "'3", "false", at(1)),
        ("g", "g1", "'3", "false", at(2)),
        ("g", "g1", "'3", "false", at(26)),  # a copy on another day counts again
        ("h", "g1", "'4", None, at(1)),
        ("i", "g1", "'4", "false", None),
    ]
    df = spark.createDataFrame([(*r, "bulk", "a.test") for r in rows], COLUMNS)
    assert as_multiset(runs.unreachable_numbers(df).collect()) == as_multiset(
        [("1", 3, at(1), None, 3), ("2", 3, at(1), None, 0), ("3", 3, at(1), at(1), 1)]
    )


def test_deliveries_are_shuffled_once_to_find_unreachable_numbers(spark):
    plan = runs.unreachable_numbers(deliveries(spark, [(at(1), "false")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the second one moves a row for each day of a number


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, expected",
    [(jobs.gateway_outages_job, sql.gateway_outages_sql), (jobs.unreachable_numbers_job, sql.unreachable_numbers_sql)],
)
def test_equals_runs_found_in_one_order(spark, sf, job, expected):
    folder = data_dir(sf)
    rows = duck_for(folder).sql(expected(jobs.STANDARD_SCOPE.excluded)).fetchall()
    assert as_multiset(job(spark, folder).collect()) == as_multiset(rows)
