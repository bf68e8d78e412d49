from relaydesk import cli, jobs
from relaydesk.plans import stored_reports

from conftest import as_multiset, data_dir


def test_cli_writes_the_summary(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = f"{scratch_dir}/summary"
    args = ["summary", "--tables", folder, "--day", "2025-03-14", "--exclude", jobs.LOAD_TEST_TENANT, "--out", out]
    assert cli.main(args) == 0
    assert as_multiset(spark.read.parquet(out).collect()) == as_multiset(jobs.sms_summary_job(spark, folder).collect())


def test_cli_runs_a_stored_query(spark, scratch_dir):
    folder = data_dir("sf0.001")
    sql_path = f"{scratch_dir}/summary.sql"
    with open(sql_path, "w") as f:
        f.write(stored_reports.SMS_SUMMARY_REPORT_SQL)
    out = f"{scratch_dir}/stored"
    args = ["sql", "--tables", folder, "--sql-file", sql_path, "--param", "day=2025-03-14", "--param", "tenant=@all",
            "--exclude", jobs.LOAD_TEST_TENANT, "--out", out]
    assert cli.main(args) == 0
    assert as_multiset(spark.read.parquet(out).collect()) == as_multiset(jobs.sms_summary_job(spark, folder).collect())


def test_cli_runs_a_whole_history_job(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = f"{scratch_dir}/agreement"
    args = ["transfer-status-agreement", "--tables", folder, "--exclude", jobs.LOAD_TEST_TENANT, "--out", out]
    assert cli.main(args) == 0
    expected = jobs.transfer_status_agreement_job(spark, folder).collect()
    assert as_multiset(spark.read.parquet(out).collect()) == as_multiset(expected)


def test_cli_passes_the_target_to_the_daily_sla(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = f"{scratch_dir}/sla"
    args = ["gateway-daily-sla", "--tables", folder, "--exclude", jobs.LOAD_TEST_TENANT, "--target", "0", "--out", out]
    assert cli.main(args) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all(r["met_target"] for r in rows)
