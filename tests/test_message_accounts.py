import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from relaydesk import jobs
from relaydesk.plans import message_accounts as accounts
from relaydesk.plans import message_accounts_sql as sql

from conftest import as_multiset, data_dir, duck_for

EXCLUDED = jobs.STANDARD_SCOPE.excluded


@pytest.mark.parametrize(
    "text, parts",
    [
        ("", 1),
        ("a" * 160, 1),
        ("a" * 161, 2),
        ("a" * 306, 2),
        ("a" * 307, 3),
        ("€" * 80, 1),  # two places each
        ("€" * 81, 2),
        ("ç" + "a" * 69, 1),  # only the capital is in the alphabet
        ("ç" + "a" * 70, 2),
        ("Ç" + "a" * 70, 1),
        ("😀" * 35, 1),  # two UTF-16 units each
        ("😀" * 36, 2),
        ("\n\r\f '\\", 1),
        ("\t" + "a" * 70, 2),
        (None, None),
    ],
)
def test_parts_of_a_text(spark, text, parts):
    assert spark.createDataFrame([(text,)], "t string").select(accounts.message_parts(F.col("t"))).first()[0] == parts


def test_statement_counts_each_report_once(spark):
    march, columns = dt.datetime(2025, 3, 31, 23, 59, 59), "id string, position int, fqdn string, inserted_raw timestamp_ntz, service_task_request_fk string"
    rows = [
        ("a", 0, "t.test", march, "long"),
        ("a", 1, "t.test", march, "long"),
        ("a", 0, "t.test", march, "long"),  # a stored copy
        ("b", 0, "t.test", march, "emoji"),
        ("c", 0, "t.test", march, None),
        ("d", 0, "t.test", march, "unknown"),
        ("e", 0, "t.test", march, "no text"),
        ("f", 0, "t.test", None, "long"),
        ("g", 0, "u.test", march, None),
    ]
    texts = {"long": "a" * 200, "emoji": "😀", "no text": None}
    requests = spark.createDataFrame([(k, json.dumps({"task": {"text": v}})) for k, v in texts.items()], "id string, entity string")
    got = accounts.tenant_message_parts(spark.createDataFrame(rows, columns), requests).collect()
    month = dt.date(2025, 3, 1)
    assert as_multiset(got) == as_multiset([("t.test", month, 6, 5, 1, 3), ("t.test", None, 1, 2, 0, 0), ("u.test", month, 1, 0, 0, 1)])


def test_longest_calling_code_wins(spark):
    codes = spark.createDataFrame([("1", "One"), ("1868", None), ("27", "South"), ("", "Empty")], "calling_code string, country string")
    destinations = ["'+1 868 5", "'1869", "'+27 82", "'2782", "'082", None, "'", "'18"]
    rows = [(d, "g", "bulk", s) for d, s in zip(destinations, ["false", "true", "false", None, "true", "x", "true", "true"])]
    df = spark.createDataFrame([*rows, ("'27", "h", "other", "true")], "destination string, gateway_id string, sms_driver_name string, successful string")
    got = {(r.calling_code, r.gateway_id): r for r in accounts.destination_country_failures(df, codes).collect()}
    assert {k: (r.country, r.deliveries, r.failures) for k, r in got.items()} == {
        ("1868", "g"): (None, 1, 1),
        ("1", "g"): ("One", 2, 0),
        ("27", "g"): ("South", 2, 1),
        ("27", "h"): ("South", 1, 0),
        (None, "g"): (None, 3, 1),
    }
    south = got["27", "g"]
    assert (south.failure_rate, south.country_failure_rate, south.gateway_failure_rate) == (1 / 2, 1 / 3, 3 / 8)
    assert [r.deliveries for r in accounts.destination_country_failures(df, codes.limit(0)).orderBy("gateway_id").collect()] == [8, 1]


def test_every_request_is_delivered_or_listed_with_its_state(spark):
    def result(fk, status=None, reports=({},), kind="smsOutboundTransferResult"):
        return json.dumps({"entityType": kind, "successful": status, "result": {"transferReports": reports}}), fk

    results = [
        result("delivered", False),
        result("delivered", True),
        result("failed", "TRUE"),
        result("failed"),
        result("unknown"),
        result("no report", True, []),
        result("no report", True, {"a": 1}),
        result("no result", True, kind="pushNotificationResult"),
        result(None, True),
        (None, "no result"),
    ]
    time = dt.datetime(2025, 3, 1)
    rows = [(str(n), time, entity, fk) for n, (entity, fk) in enumerate(results)]
    df = spark.createDataFrame(rows + rows, "id string, inserted timestamp_ntz, entity string, service_task_request_fk string")
    names = ["delivered", "failed", "unknown", "no report", "no result", "never sent"]
    got = accounts.undelivered_requests(spark.createDataFrame([(n, None) for n in names], "id string, entity string"), df)
    assert as_multiset(got.collect()) == as_multiset(
        [
            ("failed", "failed", 2, time),
            ("unknown", "unknown", 1, time),
            ("no report", "no_report", 0, time),
            ("no result", "no_result", 0, None),
            ("never sent", "no_result", 0, None),
        ]
    )


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, expected",
    [
        (jobs.destination_country_failures_job, sql.destination_country_failures_sql(EXCLUDED)),
        (jobs.tenant_message_parts_job, sql.tenant_message_parts_sql(EXCLUDED)),
        (jobs.undelivered_requests_job, sql.UNDELIVERED_REQUESTS_SQL),
    ],
)
def test_equals_expected_sql(spark, sf, job, expected):
    folder = data_dir(sf)

    def rounded(rows):
        return as_multiset(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)

    assert rounded(job(spark, folder).collect()) == rounded(duck_for(folder).sql(expected).fetchall())
