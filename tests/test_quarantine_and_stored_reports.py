import pytest
from pyspark.sql import functions as F

from relaydesk import jobs
from relaydesk.plans import quarantine
from relaydesk.plans import sms_report_sql
from relaydesk.plans import stored_reports
from relaydesk.plans.quarantine_sql import UNREADABLE_RESULTS_SQL
from relaydesk.sources.tables import RESULT, SourceTables, read_table

from conftest import as_multiset, data_dir, duck_for


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_unreadable_rows_match_reference_sql(spark, sf):
    folder = data_dir(sf)
    got = jobs.result_validation_quarantine_job(spark, folder).select(*quarantine.QUARANTINE_COLUMNS).collect()
    expected = duck_for(folder).sql(UNREADABLE_RESULTS_SQL).fetchall()
    assert as_multiset(got) == as_multiset(expected) and len(expected) > 0


def test_quarantine_splits_without_losing_rows(spark, scratch_dir):
    results = read_table(spark, data_dir("odd"), RESULT)
    kept = quarantine.quarantine(spark, results, f"{scratch_dir}/q")
    bad_ids = spark.read.parquet(f"{scratch_dir}/q").select("id").distinct()
    assert kept.count() + results.join(bad_ids, "id", "left_semi").count() == results.count()
    assert quarantine.find_unreadable(kept).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stored_summary_report_matches_summary(spark, sf):
    folder = data_dir(sf)
    got = jobs.sql_report_job(spark, folder).collect()
    scope = jobs.STANDARD_SCOPE
    expected = duck_for(folder).sql(sms_report_sql.summary_sql(scope.resolved_day, scope.excluded)).fetchall()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def test_stored_report_unset_tenant_means_all(spark):
    folder = data_dir("sf0.001")
    tables = SourceTables.from_parquet(spark, folder)
    params = dict(jobs.STORED_SUMMARY_PARAMS, tenant="@tenant")
    unset = stored_reports.run_stored_report(spark, tables, stored_reports.SMS_SUMMARY_REPORT_SQL, params)
    assert unset.collect() == jobs.sql_report_job(spark, folder).collect()
    named = stored_reports.run_stored_report(
        spark, tables, stored_reports.SMS_SUMMARY_REPORT_SQL, dict(params, tenant=jobs.LOAD_TEST_TENANT)
    )
    assert named.collect() == jobs.sms_summary_named_tenant_job(spark, folder).collect()


def test_stored_report_pushes_day_bounds_to_the_scan(spark):
    df = jobs.sql_report_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(inserted,2025-03-14T00:00)" in plan
