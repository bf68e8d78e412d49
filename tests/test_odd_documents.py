"""Hand-built rows, made up for these tests: odd arrays, keys, dates and time zones."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from relaydesk import cli, jobs
from relaydesk.functions.keys import uuid_or_null
from relaydesk.functions.timeparts import target_date
from relaydesk.plans import delivery_history as history
from relaydesk.plans import stored_reports
from relaydesk.plans.quarantine import find_unreadable
from relaydesk.plans.sms_report import Scope, sms_summary, sms_transfer_reports
from relaydesk.sources import report_sink
from relaydesk.sources.tables import SourceTables

from conftest import as_multiset, data_dir

KEY = "0b1d6c1e-3a5f-4c1e-9d2b-6f7a8b9c0d1e"
NOON = dt.datetime(2025, 3, 14, 12)
RESULT = "id string, inserted timestamp_ntz, entity string, service_task_request_fk string"


def _result(reports, name="r1", at=NOON):
    return (name, at, '{"entityType":"smsOutboundTransferResult","successful":true,"result":{"transferReports":%s}}' % reports, None)


def test_one_row_per_element_whatever_it_is(spark):
    results = spark.createDataFrame([_result('[{"smsConfigurationId":"%s","destination":"+1"}, 5, null, "x", [1]]' % KEY)], RESULT)
    got = sms_transfer_reports(results).select("sms_configuration_id", "destination").collect()
    assert as_multiset(got) == as_multiset([(KEY, "+1")] + [(None, None)] * 4)


def test_quarantine_tells_strings_from_arrays_and_checks_each_id(spark):
    rows = [
        _result('"[1,2]"', "text"),
        _result('[{"smsConfigurationId":"nonsense"}, 5]', "beside a number"),
        _result('[{"smsConfigurationId":"%s"}, 5]' % KEY, "sound"),
        _result("null", "none"),
        _result("{}", "object"),
    ]
    got = {(r["id"], r["reason"]) for r in find_unreadable(spark.createDataFrame(rows, RESULT)).collect()}
    assert got == {("text", "not_an_array"), ("beside a number", "malformed_id"), ("object", "not_an_array")}


def test_a_key_with_a_trailing_newline_is_malformed(spark):
    rows = spark.createDataFrame([(KEY,), (KEY + "\n",), (KEY.upper(),)], "k string")
    assert [r[0] for r in rows.select(uuid_or_null(F.col("k"))).collect()] == [KEY, None, KEY]


@pytest.mark.parametrize("text", ["", " ", "2025-03-14 not a time", "2025-03-14T", "2025-03-14 25:00", "2025-02-30"])
def test_text_that_is_no_date_is_an_error(text):
    with pytest.raises(ValueError):
        target_date(text)


def test_dates_with_a_time_of_day(spark):
    assert target_date("2025-03-14 23:59:59.5") == target_date("2025-3-14T08:00Z") == dt.date(2025, 3, 14)
    assert target_date(None) == target_date("@day") == dt.date.today()


def test_lateness_is_the_same_in_every_session_time_zone(spark):
    # The two times lie on either side of New York's change of clocks.
    rows = [("f", 0, "a", dt.datetime(2025, 3, 9, 4)), ("f", 1, "b", dt.datetime(2025, 3, 9, 1))]
    results = spark.createDataFrame(rows, "file string, row_index long, id string, inserted timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [(r["id"], r["lateness_seconds"]) for r in history.late_results(results).collect()] == [("b", 10800.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _tables(spark, app_id):
    return SourceTables(
        tenants=spark.createDataFrame([(KEY, '{"fqdn":"a.example.com"}')], "id string, entity string"),
        gateways=spark.createDataFrame([(KEY, '{"name":"g","appId":"%s"}' % app_id)], "id string, entity string"),
        requests=spark.createDataFrame([], "id string, entity string"),
        results=spark.createDataFrame([_result('[{"smsConfigurationId":"%s"}, 7]' % KEY)], RESULT),
    )


def test_stored_report_equals_the_summary_and_takes_no_exclusions(spark):
    tables = _tables(spark, KEY)
    params = {"day": "2025-03-14", "tenant": "all", "excluded": []}
    got = stored_reports.run_stored_report(spark, tables, stored_reports.SMS_SUMMARY_REPORT_SQL, params).collect()
    assert len(got) == 1 and as_multiset(got) == as_multiset(sms_summary(tables, Scope(day="2025-03-14")).collect())


def test_stored_report_fails_on_a_malformed_tenant_key_in_use(spark):
    params = {"day": "2025-03-14", "tenant": "all", "excluded": []}
    with pytest.raises(Exception, match="malformed UUID in gateway appId"):
        stored_reports.run_stored_report(spark, _tables(spark, "nonsense"), stored_reports.SMS_SUMMARY_REPORT_SQL, params).collect()


def _report_table(spark, scratch_dir, name):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    report_sink.report_table_create(spark, f"{name}.report", location=f"{scratch_dir}/{name}/report")
    return f"{name}.report"


def test_cli_exports_a_stored_query_for_day_and_tenant(spark, scratch_dir):
    table = _report_table(spark, scratch_dir, "cli_export")
    path = f"{scratch_dir}/summary.sql"
    with open(path, "w") as f:
        f.write(stored_reports.SMS_SUMMARY_REPORT_SQL)
    folder = data_dir("sf0.001")
    args = ["sql", "--tables", folder, "--sql-file", path, "--day", "2025-03-14", "--tenant", jobs.BUSIEST_TENANT]
    assert cli.main([*args, "--export-table", table, "--no-header"]) == 0
    expected = sms_summary(SourceTables.from_parquet(spark, folder), Scope(day="2025-03-14", tenant=jobs.BUSIEST_TENANT)).count()
    assert spark.table(table).count() == expected > 0


def test_ten_replaces_keep_the_folder_depth(spark, scratch_dir):
    table = _report_table(spark, scratch_dir, "ten_loads")
    depths = set()
    for k in range(10):
        report_sink.export(spark, spark.range(k, k + 1), table, header=False)
        depths.add(report_sink.table_location(spark, table).count("/"))
    assert len(depths) == 1 and [r[0] for r in spark.table(table).collect()] == ["9"]


@pytest.mark.parametrize("failing, rows", [("ALTER TABLE", ["1"]), ("REFRESH TABLE", ["2"])])
def test_a_failure_while_publishing_leaves_old_or_new_rows(spark, scratch_dir, monkeypatch, failing, rows):
    table = _report_table(spark, scratch_dir, "failing_" + failing.split()[0].lower())
    report_sink.export(spark, spark.range(1, 2), table, header=False)
    run = type(spark).sql

    def fails(self, text, *args, **kwargs):
        if text.startswith(failing):
            raise RuntimeError("the catalog is gone")
        return run(self, text, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", fails)
        with pytest.raises(RuntimeError):
            report_sink.export(spark, spark.range(2, 3), table, header=False)
    spark.catalog.refreshTable(table)
    assert [r[0] for r in spark.table(table).collect()] == rows


def test_an_existing_table_is_not_defined_again(spark, scratch_dir):
    table = _report_table(spark, scratch_dir, "defined_once")
    report_sink.export(spark, spark.range(1), table, header=False)
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        report_sink.report_table_create(spark, table)
    assert spark.table(table).count() == 1


def test_a_report_written_as_text_is_no_object(spark):
    # Made-up document: the first element is JSON text that holds an object.
    inside = json.dumps({"smsConfigurationId": "text", "destination": "1"})
    document = '{"entityType": "smsOutboundTransferResult", "result": {"transferReports": [%s, {"smsConfigurationId": "a"}, %s]}}'
    df = spark.createDataFrame([("r", NOON, document % (json.dumps(inside), '{"destination": "2"}'), None)], RESULT)
    got = sms_transfer_reports(df).orderBy("position").select("position", "sms_configuration_id", "destination").collect()
    assert [tuple(r) for r in got] == [(0, None, None), (1, "a", None), (2, None, "2")]
