import pytest

from relaydesk import cli
from relaydesk.sources.report_sink import LoadRejected, report_table_create
from relaydesk.plans.settings_export import SettingsError, read_settings

from conftest import data_dir

SETTINGS = {
    "sql_filename": "query.sql",
    "destinationSchema": "default",
    "destinationTable": "",
    "b_do_truncate_export_table": "true",
    "b_insert_query_header": "true",
}


@pytest.fixture
def report(spark, scratch_dir):
    """A report table with one earlier row, and a function that runs settings files for it."""
    name = "loads_" + scratch_dir.rpartition("-")[2]
    report_table_create(spark, name, location=f"{scratch_dir}/{name}/initial")
    spark.sql(f"INSERT INTO `{name}` VALUES ('earlier', null, null, null, null, null, null, null, null)")

    def run(*queries, **changes):
        args = ["settings", "--tables", data_dir("sf0.001"), "--day", "2025-03-14", "--exclude", "x.test", "--param", "word=bound"]
        for n, query in enumerate(queries):
            settings = SETTINGS | {"destinationTable": name, "sql_filename": f"{n}.sql"} | changes
            if query is not None:
                with open(f"{scratch_dir}/{n}.sql", "w") as f:
                    f.write(query)
            with open(f"{scratch_dir}/{n}.properties", "w") as f:
                f.write("# a load\n" + "".join(f"{k}={v}\n" for k, v in settings.items() if v is not None))
            args += ["--settings", f"{scratch_dir}/{n}.properties"]
        cli.main(args)

    run.rows = lambda: sorted(tuple(v for v in r if v is not None) for r in spark.table(name).collect())
    return run


def test_replaces_with_a_header_and_binds_the_parameters(report, capsys):
    report("SELECT :word AS w, :day AS d, :tenant AS t, size(:excluded) AS n")
    assert report.rows() == [("bound", "2025-03-14", "all", "1"), ("w", "d", "t", "n")]
    assert "loaded 2 records of 4 columns" in capsys.readouterr().out


def test_only_the_exact_word_true_switches_a_flag_on(report):
    report("SELECT 1 AS a", "SELECT 2 AS a", b_do_truncate_export_table="TRUE", b_insert_query_header="yes")
    assert report.rows() == [("1",), ("2",), ("earlier",)]


def test_reads_the_source_tables(report):
    report("SELECT count(*) AS tenants FROM app")
    assert report.rows() == [("48",), ("tenants",)]


@pytest.mark.parametrize(
    "query, changes, error",
    [
        ("SELECT 1 AS a", {"b_insert_query_header": None}, SettingsError),
        ("SELECT 1 AS a", {"b_do_truncate_export_table": None}, SettingsError),
        ("SELECT 1 AS a", {"sql_filename": None}, SettingsError),
        (None, {}, SettingsError),
        (" \n", {}, SettingsError),
        ("SELECT 1 AS a", {"destinationTable": "no_such_table"}, LoadRejected),
        ("SELECT 1 AS a WHERE false", {}, LoadRejected),
        ("SELECT 1,2,3,4,5,6,7,8,9,10", {}, LoadRejected),
        ("SELECT string(raise_error('stop')) AS a FROM app", {}, Exception),
        ("SELECT nothing FROM nowhere", {}, Exception),
    ],
)
def test_an_error_leaves_the_destination_as_it_was(report, query, changes, error):
    with pytest.raises(error):
        report(query, **changes)
    assert report.rows() == [("earlier",)]


def test_query_file_is_looked_up_beside_the_settings_unless_absolute(spark, scratch_dir):
    for name, expected in (("q.sql", f"{scratch_dir}/q.sql"), ("/srv/q.sql", "/srv/q.sql"), ("s3://b/q.sql", "s3://b/q.sql")):
        with open(f"{scratch_dir}/one.properties", "w") as f:
            f.write("".join(f"{k}={v}\n" for k, v in (SETTINGS | {"sql_filename": name, "destinationTable": "t"}).items()))
        assert read_settings(spark, f"{scratch_dir}/one.properties").sql_file == expected


def test_settings_job_needs_files_and_no_other_destination():
    for extra in ([], ["--settings", "a", "--out", "b"]):
        with pytest.raises(SystemExit):
            cli.parse_args(["settings", "--tables", "t", *extra])
