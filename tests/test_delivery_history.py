import os

import pytest

from relaydesk import jobs
from relaydesk.plans import delivery_history as history
from relaydesk.plans import delivery_history_sql as sql
from relaydesk.plans import sms_report as report
from relaydesk.plans import sms_report_sql as report_sql
from relaydesk.sources.tables import RESULT, SourceTables, read_table, table_path

from conftest import data_dir, duck_for

EXCLUDED = jobs.STANDARD_SCOPE.excluded


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def _all_span(spark, folder):
    return report.all_span_deliveries(SourceTables.from_parquet(spark, folder), "all", EXCLUDED)


CASES = {
    "summary_all_days": (lambda s, f: history.summary_all_days(_all_span(s, f)), lambda f: sql.summary_all_days_sql(EXCLUDED)),
    "tenant_daily_totals": (lambda s, f: history.tenant_daily_totals(_all_span(s, f)), lambda f: sql.tenant_daily_totals_sql(EXCLUDED)),
    "gateway_failure_rate": (lambda s, f: history.gateway_failure_rate(_all_span(s, f)), lambda f: sql.gateway_failure_rate_sql(EXCLUDED)),
    "error_breakdown": (lambda s, f: history.error_breakdown(_all_span(s, f)), lambda f: sql.error_breakdown_sql(EXCLUDED)),
    "hourly_profile": (lambda s, f: history.hourly_profile(_all_span(s, f)), lambda f: sql.hourly_profile_sql(EXCLUDED)),
    "top_destinations": (lambda s, f: history.top_destinations(_all_span(s, f)), lambda f: sql.top_destinations_sql(EXCLUDED)),
    "orphan_deliveries": (
        lambda s, f: history.orphan_deliveries(_all_span(s, f), read_table(s, f, "service_task_request")),
        lambda f: sql.orphan_deliveries_sql(EXCLUDED),
    ),
    "unmatched_transfer_reports": (lambda s, f: jobs.unmatched_transfer_reports_job(s, f), lambda f: sql.UNMATCHED_SQL),
    "duplicate_results": (lambda s, f: history.duplicate_results(read_table(s, f, RESULT)), lambda f: sql.DUPLICATE_RESULTS_SQL),
    "request_retries": (lambda s, f: jobs.request_retries_job(s, f), lambda f: sql.REQUEST_RETRIES_SQL),
    "retry_outcomes": (lambda s, f: jobs.retry_outcomes_job(s, f), lambda f: sql.RETRY_OUTCOMES_SQL),
    "gateway_daily_sla": (
        lambda s, f: jobs.gateway_daily_sla_job(s, f),
        lambda f: sql.gateway_daily_sla_sql(EXCLUDED, jobs.GATEWAY_SLA_TARGET),
    ),
    "transfer_status_agreement": (
        lambda s, f: jobs.transfer_status_agreement_job(s, f),
        lambda f: sql.transfer_status_agreement_sql(EXCLUDED),
    ),
    "attempt_success": (lambda s, f: jobs.attempt_success_job(s, f), lambda f: sql.attempt_success_sql(EXCLUDED)),
    "late_results": (lambda s, f: jobs.late_results_job(s, f), lambda f: sql.late_results_sql(table_path(f, RESULT))),
    "destination_first_seen": (
        lambda s, f: jobs.destination_first_seen_job(s, f),
        lambda f: sql.destination_first_seen_sql(EXCLUDED, jobs.HISTORY_FIRST_DAY, jobs.HISTORY_LAST_DAY),
    ),
    "summary_named_tenant": (
        lambda s, f: jobs.sms_summary_named_tenant_job(s, f),
        lambda f: report_sql.summary_sql(jobs.REPORT_DAY, EXCLUDED, jobs.LOAD_TEST_TENANT),
    ),
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_history_matches_expected_sql(spark, sf, name):
    folder = data_dir(sf)
    fn, oracle = CASES[name]
    got = fn(spark, folder).collect()
    expected = duck_for(folder).sql(oracle(folder)).fetchall()
    assert _norm(got) == _norm(expected)


def test_top_destinations_ranked_in_order(spark):
    rows = jobs.top_destinations_job(spark, data_dir("sf0.001")).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["deliveries"] for r in rows] == sorted((r["deliveries"] for r in rows), reverse=True)


def test_late_rows_found_across_blocks(spark, monkeypatch):
    folder = data_dir("sf0.001")
    whole = jobs.late_results_job(spark, folder).collect()
    # Small blocks force the running max to cross block boundaries.
    monkeypatch.setattr(history, "LATE_BLOCK_ROWS", 7)
    blocked = jobs.late_results_job(spark, folder).collect()
    assert _norm(whole) == _norm(blocked) and len(whole) > 0


def test_orphans_close_the_daily_count(spark):
    folder = data_dir("sf0.001")
    tables = SourceTables.from_parquet(spark, folder)
    scope = jobs.STANDARD_SCOPE
    count = report.sms_count(tables, scope).first()["count"]
    detail = report.sms_detail(tables, scope).count()
    day_orphans = history.orphan_deliveries(report.sms_deliveries(tables, scope), tables.requests).count()
    assert count == detail + day_orphans


def test_named_detail_never_shows_excluded_tenant(spark):
    rows = jobs.sms_detail_named_tenant_job(spark, data_dir("odd")).collect()
    assert all(r.fqdn == jobs.BUSIEST_TENANT for r in rows)


def test_transfer_status_agreement_counts_each_contradiction(spark):
    cols = "gateway_id string, sms_driver_name string, fqdn string, successful string, transfer_status string"
    rows = [
        ("g1", "bulk", "a.test", "true", "SENT"),
        ("g1", "bulk", "a.test", "false", "SENT"),
        ("g1", "bulk", "a.test", "false", " sent "),
        ("g1", "bulk", "a.test", "true", "FAILED"),
        ("g1", "bulk", "a.test", "TRUE", "FAILED"),
        ("g1", "bulk", "a.test", None, "SENT"),
        ("g1", "bulk", "a.test", "true", None),
        ("g1", "bulk", "a.test", "true", "FAILED"),
        ("g2", None, None, "false", None),
        ("g2", None, None, None, None),
    ]
    got = {r["gateway_id"]: r.asDict() for r in history.transfer_status_agreement(spark.createDataFrame(rows, cols)).collect()}
    g1 = got["g1"]
    assert (g1["deliveries"], g1["with_status"]) == (8, 7)
    assert (g1["sent_but_failed"], g1["failed_but_succeeded"], g1["status_without_outcome"]) == (2, 2, 1)
    assert g1["disagreement_rate"] == pytest.approx(4 / 7)
    g2 = got["g2"]
    assert (g2["deliveries"], g2["with_status"], g2["sent_but_failed"], g2["failed_but_succeeded"]) == (2, 0, 0, 0)
    assert g2["disagreement_rate"] is None


def test_attempt_success_groups_missing_attempts_together(spark):
    cols = "gateway_id string, sms_driver_name string, fqdn string, successful string, attempt string"
    rows = [
        ("g1", "bulk", "a.test", "true", "1"),
        ("g1", "bulk", "a.test", "false", "1"),
        ("g1", "bulk", "a.test", "true", "2"),
        ("g1", "bulk", "a.test", "true", "2"),
        ("g1", "bulk", "a.test", None, None),
        ("g1", "bulk", "a.test", "TRUE", None),
        ("g2", None, None, "true", "1"),
    ]
    got = {
        (r["gateway_id"], r["attempt"]): (r["deliveries"], r["successes"], r["failures"], r["success_rate"])
        for r in history.attempt_success(spark.createDataFrame(rows, cols)).collect()
    }
    assert got == {
        ("g1", "1"): (2, 1, 1, 0.5),
        ("g1", "2"): (2, 2, 0, 1.0),
        ("g1", None): (2, 0, 1, 0.0),
        ("g2", "1"): (1, 1, 0, 1.0),
    }
