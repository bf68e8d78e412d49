import pytest
from pyspark.sql import functions as F

from relaydesk import jobs
from relaydesk.plans import sms_report as report
from relaydesk.plans import sms_report_sql as sql
from relaydesk.sources.tables import SourceTables

from conftest import as_multiset, data_dir, duck_for

SCOPE = jobs.STANDARD_SCOPE
CASES = [
    ("summary", report.sms_summary, lambda: sql.summary_sql(SCOPE.resolved_day, SCOPE.excluded)),
    ("count", report.sms_count, lambda: sql.count_sql(SCOPE.resolved_day, SCOPE.excluded)),
    ("deliveries", report.sms_deliveries, lambda: sql.deliveries_sql(SCOPE.resolved_day, SCOPE.excluded)),
    ("detail", report.sms_detail, lambda: sql.detail_sql(SCOPE.resolved_day, SCOPE.excluded)),
    ("failures", report.sms_failures, lambda: sql.detail_sql(SCOPE.resolved_day, SCOPE.excluded, True)),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,oracle", CASES, ids=[c[0] for c in CASES])
def test_report_matches_expected_sql(spark, sf, name, fn, oracle):
    folder = data_dir(sf)
    got = fn(SourceTables.from_parquet(spark, folder), SCOPE).collect()
    expected = duck_for(folder).sql(oracle()).fetchall()
    assert as_multiset(got) == as_multiset(expected)


def test_summary_is_sorted_nulls_last(spark):
    rows = report.sms_summary(SourceTables.from_parquet(spark, data_dir("odd")), SCOPE).collect()
    keys = [tuple((v is None, v) for v in r[:4]) for r in rows]
    assert keys == sorted(keys)


def test_detail_sorted_by_tenant_then_time(spark):
    rows = report.sms_detail(SourceTables.from_parquet(spark, data_dir("odd")), SCOPE).collect()
    keys = [((r.fqdn is None, r.fqdn), (r.inserted is None, r.inserted)) for r in rows]
    assert keys == sorted(keys)


def test_count_equals_sum_of_summary(spark):
    tables = SourceTables.from_parquet(spark, data_dir("sf0.001"))
    total = report.sms_count(tables, SCOPE).first()["count"]
    summed = report.sms_summary(tables, SCOPE).agg(F.sum("sms_sent_counter")).first()[0]
    assert total == summed and total > 0


def test_failures_subset_of_detail(spark):
    tables = SourceTables.from_parquet(spark, data_dir("odd"))
    detail = report.sms_detail(tables, SCOPE)
    failures = report.sms_failures(tables, SCOPE)
    assert failures.exceptAll(detail).count() == 0
    assert all(r.successful is not None and r.successful != "true" for r in failures.collect())


def test_empty_day_counts_zero(spark):
    tables = SourceTables.from_parquet(spark, data_dir("sf0.001"))
    scope = report.Scope(day="2024-01-01", excluded=SCOPE.excluded)
    assert report.sms_count(tables, scope).collect()[0]["count"] == 0


def test_named_tenant_sees_excluded_summary_but_no_text(spark):
    tables = SourceTables.from_parquet(spark, data_dir("sf0.01"))
    scope = report.Scope(day=SCOPE.day, tenant=jobs.LOAD_TEST_TENANT, excluded=SCOPE.excluded)
    assert report.sms_summary(tables, scope).count() > 0
    assert report.sms_detail(tables, scope).count() == 0


def test_unset_tenant_parameter_means_all(spark):
    tables = SourceTables.from_parquet(spark, data_dir("sf0.001"))
    a = report.sms_count(tables, report.Scope(day=SCOPE.day, tenant="@fqdn", excluded=SCOPE.excluded)).first()
    b = report.sms_count(tables, SCOPE).first()
    assert a == b


def test_plan_pushes_day_bounds_and_explodes_once(spark):
    df = report.sms_summary(SourceTables.from_parquet(spark, data_dir("sf0.001")), SCOPE)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(inserted), GreaterThan(inserted" in plan
    result_scan_side = plan.split("BroadcastExchange")[0]
    # One parse of each result document, one expansion of its report array and one parse of each element.
    assert result_scan_side.count("from_json(") == 2
    assert result_scan_side.count("Generate explode(") == 2
    assert result_scan_side.count("Generate posexplode(") == 1
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_detail_for_named_tenants_is_the_union_of_single_reports(spark, sf):
    tables = SourceTables.from_parquet(spark, data_dir(sf))
    names = (jobs.BUSIEST_TENANT, jobs.LOAD_TEST_TENANT)
    parts = [report.sms_detail(tables, report.Scope(day=SCOPE.day, tenant=t, excluded=SCOPE.excluded)) for t in names]
    union = parts[0].unionByName(parts[1]).collect()
    got = report.sms_detail_for_tenants(tables, SCOPE.day, names, SCOPE.excluded).collect()
    assert as_multiset(got) == as_multiset(union) and len(got) > 0
    assert all(r.fqdn == jobs.BUSIEST_TENANT for r in got)
