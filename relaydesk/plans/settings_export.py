"""Exports described by settings files: a stored query, its destination and how to load it.

A settings file has ``name=value`` lines:

    sql_filename=summary.sql            the stored query; a relative name is looked up beside the settings file
    destinationSchema=reports           schema and name of an existing report table
    destinationTable=public_report
    b_do_truncate_export_table=true     replace the table's rows instead of adding to them
    b_insert_query_header=true          load the column names as the first row

A flag is on only if its value is exactly ``true``.  Every setting is
required; other names, such as those of a database connection, are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from relaydesk.plans.stored_reports import run_stored_report
from relaydesk.sources.report_sink import APPEND, REPLACE, LoadCount, export
from relaydesk.sources.tables import SourceTables

ON = "true"


class SettingsError(ValueError):
    """A settings file, or the query that it names, cannot be used."""


@dataclass(frozen=True)
class ExportSettings:
    sql_file: str
    table: str
    replace: bool
    header: bool


def read_text_file(spark: SparkSession, path: str) -> str:
    """A small text file from any file system that Spark can reach, read by the driver alone."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(where) or files.getFileStatus(where).isDirectory():
        raise SettingsError(f"no such file: {path}")
    stream = files.open(where)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_settings(spark: SparkSession, path: str) -> ExportSettings:
    """Read and check a settings file; the query file and the destination are not looked at yet."""
    jvm = spark.sparkContext._jvm
    values = jvm.java.util.Properties()
    values.load(jvm.java.io.StringReader(read_text_file(spark, path)))

    def setting(name: str) -> str:
        value = values.getProperty(name)
        if not value:
            raise SettingsError(f"{path}: {name} is missing")
        return value

    sql_file = setting("sql_filename")
    if not sql_file.startswith("/") and "://" not in sql_file and not sql_file.startswith("file:"):
        folder = path.rpartition("/")[0]
        sql_file = f"{folder}/{sql_file}" if folder else sql_file
    return ExportSettings(
        sql_file=sql_file,
        table=f"{setting('destinationSchema')}.{setting('destinationTable')}",
        replace=setting("b_do_truncate_export_table") == ON,
        header=setting("b_insert_query_header") == ON,
    )


def run_settings_export(spark: SparkSession, tables: SourceTables, path: str, params: Mapping[str, Any]) -> LoadCount:
    """Run the stored query of the settings file at ``path`` and load its result as the file says.

    ``params`` are bound into the query by name.  The destination is changed
    only after the query has run and returned rows, so any error before that
    (a missing setting, file or table, a failing query, an empty result, too
    many columns) leaves it as it was.
    """
    settings = read_settings(spark, path)
    query = read_text_file(spark, settings.sql_file)
    if not query.strip():
        raise SettingsError(f"{settings.sql_file} holds no query")
    result = run_stored_report(spark, tables, query, params)
    return export(spark, result, settings.table, mode=REPLACE if settings.replace else APPEND, header=settings.header)
