"""Ready-to-run jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the platform's Parquet
tables and returns a lazy ``DataFrame``.  The daily report jobs use the
standard scope below: one day, every tenant, and the internal load-test
tenant excluded.  Jobs that take other settings call the plan functions in
``relaydesk.plans`` directly.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from relaydesk.operators.filters import ALL_TENANTS
from relaydesk.plans import building_blocks as blocks
from relaydesk.plans import delivery_history as history
from relaydesk.plans import delivery_models as models
from relaydesk.plans import delivery_windows as windows
from relaydesk.plans import failure_runs, quarantine, stored_reports, volume_forecast
from relaydesk.plans import message_accounts as accounts
from relaydesk.plans import sms_report as report
from relaydesk.plans import summary_maintenance as maintenance
from relaydesk.session import work_root
from relaydesk.sources.tables import APP, CALLING_CODE, GATEWAY, REQUEST, RESULT, SourceTables, read_table, table_path

# The standard report scope: the day under review and the tenant hidden from
# reports over all tenants (an internal load-test tenant).
REPORT_DAY = _dt.date(2025, 3, 14)
LOAD_TEST_TENANT = "loadtest.example.net"
STANDARD_SCOPE = report.Scope(day=REPORT_DAY, tenant="all", excluded=(LOAD_TEST_TENANT,))


def sms_deliveries_job(spark: SparkSession, base: str) -> DataFrame:
    return report.sms_deliveries(SourceTables.from_parquet(spark, base), STANDARD_SCOPE)


def sms_count_job(spark: SparkSession, base: str) -> DataFrame:
    return report.sms_count(SourceTables.from_parquet(spark, base), STANDARD_SCOPE)


def sms_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return report.sms_summary(SourceTables.from_parquet(spark, base), STANDARD_SCOPE)


def sms_detail_job(spark: SparkSession, base: str) -> DataFrame:
    return report.sms_detail(SourceTables.from_parquet(spark, base), STANDARD_SCOPE)


def sms_failures_job(spark: SparkSession, base: str) -> DataFrame:
    return report.sms_failures(SourceTables.from_parquet(spark, base), STANDARD_SCOPE)


def app_listing_job(spark: SparkSession, base: str) -> DataFrame:
    return report.app_listing(read_table(spark, base, APP))


# Whole-history analytics over every stored result, same tenant exclusion.
HISTORY_FIRST_DAY = _dt.date(2025, 3, 1)
HISTORY_LAST_DAY = _dt.date(2025, 3, 31)


def _all_span(spark: SparkSession, base: str) -> DataFrame:
    return report.all_span_deliveries(SourceTables.from_parquet(spark, base), ALL_TENANTS, STANDARD_SCOPE.excluded)


def sms_summary_all_days_job(spark: SparkSession, base: str) -> DataFrame:
    return history.summary_all_days(_all_span(spark, base))


def tenant_daily_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return history.tenant_daily_totals(_all_span(spark, base))


def gateway_failure_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return history.gateway_failure_rate(_all_span(spark, base))


def error_breakdown_job(spark: SparkSession, base: str) -> DataFrame:
    return history.error_breakdown(_all_span(spark, base))


def hourly_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return history.hourly_profile(_all_span(spark, base))


def top_destinations_job(spark: SparkSession, base: str) -> DataFrame:
    return history.top_destinations(_all_span(spark, base), 10)


def orphan_deliveries_job(spark: SparkSession, base: str) -> DataFrame:
    return history.orphan_deliveries(_all_span(spark, base), read_table(spark, base, REQUEST))


def unmatched_transfer_reports_job(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables.from_parquet(spark, base)
    return history.unmatched_transfer_reports(t.results, t.gateways, t.tenants)


def duplicate_results_job(spark: SparkSession, base: str) -> DataFrame:
    return history.duplicate_results(read_table(spark, base, RESULT))


def request_retries_job(spark: SparkSession, base: str) -> DataFrame:
    return history.request_retries(read_table(spark, base, RESULT), read_table(spark, base, REQUEST))


def late_results_job(spark: SparkSession, base: str) -> DataFrame:
    return history.late_results(history.read_results_with_position(spark, table_path(base, RESULT)))


def destination_first_seen_job(spark: SparkSession, base: str) -> DataFrame:
    return history.destination_first_seen(_all_span(spark, base), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


# Tenant-named reports: the busiest tenant and the usually excluded one.
BUSIEST_TENANT = "notify-hub.example.com"


def sms_summary_named_tenant_job(spark: SparkSession, base: str) -> DataFrame:
    scope = report.Scope(day=REPORT_DAY, tenant=LOAD_TEST_TENANT, excluded=STANDARD_SCOPE.excluded)
    return report.sms_summary(SourceTables.from_parquet(spark, base), scope)


def sms_detail_named_tenant_job(spark: SparkSession, base: str) -> DataFrame:
    tables = SourceTables.from_parquet(spark, base)
    return report.sms_detail_for_tenants(
        tables, REPORT_DAY, (BUSIEST_TENANT, LOAD_TEST_TENANT), STANDARD_SCOPE.excluded
    )


# Building blocks of the reports, each over a whole source table.
TENANT_PARAMETER_TEXTS = ("@all", "all", BUSIEST_TENANT, "@", "", None, " @x")
DAY_PARAMETER_TEXTS = ("2025-03-14", "2025-3-4", "@dateto", None)
TENANT_SCOPES = (ALL_TENANTS, BUSIEST_TENANT)


def _results(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RESULT)


def uuid_key_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.gateway_app_keys(read_table(spark, base, GATEWAY))


def text_prefix_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.prefixed_destinations(_results(spark, base))


def param_default_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.tenants_selected(read_table(spark, base, APP), TENANT_PARAMETER_TEXTS, ALL_TENANTS, STANDARD_SCOPE.excluded)


def target_date_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.results_per_target_day(_results(spark, base), DAY_PARAMETER_TEXTS)


def day_bounds_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.result_days(_results(spark, base))


def round_second_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.rounded_times(_results(spark, base))


def hour_bucket_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.hour_buckets(_results(spark, base))


def scalar_cast_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.tenant_versions(read_table(spark, base, APP))


def json_explode_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.transfer_report_rows(_results(spark, base))


def json_text_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.gateway_fields(read_table(spark, base, GATEWAY))


def json_path_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.request_message_texts(read_table(spark, base, REQUEST))


def join_gateway_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.reports_with_gateway(_results(spark, base), read_table(spark, base, GATEWAY))


def join_tenant_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.gateways_with_tenant(read_table(spark, base, GATEWAY), read_table(spark, base, APP))


def join_request_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.results_with_request(_results(spark, base), read_table(spark, base, REQUEST))


def group_count_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.results_by_type_and_status(_results(spark, base))


def global_count_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.row_count(_results(spark, base))


def sort_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.tenants_in_order(read_table(spark, base, APP))


def limit_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.any_rows(_results(spark, base).select("id", "inserted"), 20)


def table_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.scanned_results(_results(spark, base))


def filter_day_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.results_inside_day(_results(spark, base), REPORT_DAY)


def filter_entity_type_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.sms_results(_results(spark, base))


def filter_tenant_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.tenants_in_scope(read_table(spark, base, APP), TENANT_SCOPES, STANDARD_SCOPE.excluded)


def filter_excluded_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.tenants_not_excluded(read_table(spark, base, APP), STANDARD_SCOPE.excluded)


def filter_failures_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.failed_results(_results(spark, base))


def stringify_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.results_as_text(_results(spark, base))


def positional_columns_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.positional(sms_deliveries_job(spark, base).select("fqdn", "sms_driver_name", "fqdn"))


def null_pad_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.padded_text(sms_summary_job(spark, base))


def header_row_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.text_with_header(sms_summary_job(spark, base))


def constant_row_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks.constant_rows(spark, read_table(spark, base, APP))


# Windows and approximate statistics over the whole history.
def gateway_failure_sliding_job(spark: SparkSession, base: str) -> DataFrame:
    return windows.gateway_failure_sliding(_all_span(spark, base))


def destination_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return windows.destination_sessions(_all_span(spark, base))


def approx_distinct_destinations_job(spark: SparkSession, base: str) -> DataFrame:
    return windows.approx_distinct_destinations(_all_span(spark, base))


def approx_top_destinations_job(spark: SparkSession, base: str) -> DataFrame:
    return windows.top_destinations_by_share(_all_span(spark, base), 0.01)


def approx_delivery_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return windows.approx_delivery_quantiles(_all_span(spark, base))


# Quarantine of unreadable result documents, and the summary as a stored SQL report.
def result_validation_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the quarantined rows to their own table in the work folder and returns that table."""
    path = f"{work_root(spark)}/quarantine/{uuid.uuid4().hex}"
    quarantine.quarantine(spark, read_table(spark, base, RESULT), path)
    return spark.read.parquet(path)


STORED_SUMMARY_PARAMS = {"day": REPORT_DAY.isoformat(), "tenant": ALL_TENANTS, "excluded": list(STANDARD_SCOPE.excluded)}


def sql_report_job(spark: SparkSession, base: str) -> DataFrame:
    tables = SourceTables.from_parquet(spark, base)
    return stored_reports.run_stored_report(spark, tables, stored_reports.SMS_SUMMARY_REPORT_SQL, STORED_SUMMARY_PARAMS)


# Stored summaries: the March backfill into a day-partitioned table.
def sms_daily_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """Backfills every March day into a new table in the work folder and returns its rows."""
    out = f"{work_root(spark)}/daily_summary/{uuid.uuid4().hex}"
    tables = SourceTables.from_parquet(spark, base)
    return maintenance.backfill_daily_summaries(
        spark, tables, HISTORY_FIRST_DAY, HISTORY_LAST_DAY, out, STANDARD_SCOPE.excluded
    )


# Failure model and error causes over the whole history.
MODEL_CUTOFF = _dt.date(2025, 3, 25)


def delivery_failure_model_job(spark: SparkSession, base: str) -> DataFrame:
    return models.failure_model(_all_span(spark, base), MODEL_CUTOFF)


def error_text_topics_job(spark: SparkSession, base: str) -> DataFrame:
    return models.error_causes(_all_span(spark, base))


def retry_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    return history.retry_outcomes(read_table(spark, base, RESULT), read_table(spark, base, REQUEST))


# Share of a gateway's deliveries in a day that must succeed.
GATEWAY_SLA_TARGET = 0.95


def gateway_daily_sla_job(spark: SparkSession, base: str) -> DataFrame:
    return history.gateway_daily_sla(_all_span(spark, base), GATEWAY_SLA_TARGET)


def transfer_status_agreement_job(spark: SparkSession, base: str) -> DataFrame:
    return history.transfer_status_agreement(_all_span(spark, base))


def attempt_success_job(spark: SparkSession, base: str) -> DataFrame:
    return history.attempt_success(_all_span(spark, base))


# Runs of failures, routes, message parts and capacity.
def gateway_outages_job(spark: SparkSession, base: str) -> DataFrame:
    return failure_runs.gateway_outages(_all_span(spark, base))


def unreachable_numbers_job(spark: SparkSession, base: str) -> DataFrame:
    return failure_runs.unreachable_numbers(_all_span(spark, base))


def destination_country_failures_job(spark: SparkSession, base: str) -> DataFrame:
    return accounts.destination_country_failures(_all_span(spark, base), read_table(spark, base, CALLING_CODE))


def tenant_message_parts_job(spark: SparkSession, base: str) -> DataFrame:
    return accounts.tenant_message_parts(_all_span(spark, base), read_table(spark, base, REQUEST))


def undelivered_requests_job(spark: SparkSession, base: str) -> DataFrame:
    return accounts.undelivered_requests(read_table(spark, base, REQUEST), read_table(spark, base, RESULT))


def gateway_volume_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return volume_forecast.gateway_volume_forecast(_all_span(spark, base), MODEL_CUTOFF)
