"""The all-text report table as a Spark catalog table, and loads into it.

A load is staged, checked and then published:

1. the destination must exist and the result must be 1 to ``width`` columns
   wide — both checked from the catalog and the analyzed schema, before any
   job runs;
2. the shaped rows are written by the executors to a new staging directory,
   and counted from the staged files' footers;
3. an empty result (header not counted) is rejected; the destination has not
   been touched;
4. publish: *replace* points the table at the staged directory with one
   catalog operation (``ALTER TABLE … SET LOCATION``), so readers see either
   the old rows or the new ones, never a mix; *append* inserts the staged rows
   through Spark's commit protocol, so a failed task leaves no rows behind.

Staging directories live beside the table's own location, which a cluster
keeps on shared storage.  Replaced generations are left in place for readers
still scanning them; this module deletes only staging it created in the same
run and then failed to publish.  Once the switch to a staged directory has
been sent, that directory goes only if the catalog confirms that the table
points elsewhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from relaydesk.operators.shaping import REPORT_WIDTH, null_pad, positional_columns, report_column_names, stringify, with_header

APPEND = "append"
REPLACE = "replace"


class LoadRejected(ValueError):
    """A result that must not be loaded: no destination, bad width or no rows."""


@dataclass(frozen=True)
class LoadCount:
    """Columns of the query result and records written, header included."""

    columns: int
    rows_loaded: int
    data_rows: int


def quote_name(name: str) -> str:
    """Quote each part of a possibly qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def report_table_create(
    spark: SparkSession, table: str, location: str | None = None, width: int = REPORT_WIDTH, columns: Sequence[str] = ()
) -> None:
    """Define an empty all-text report table; an existing name is an error.

    It has the named ``columns``, such as those of an existing report table,
    or else ``width`` columns with the standard names.
    """
    cols = ", ".join(f"{quote_name(c)} STRING" for c in columns or report_column_names(width))
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {quote_name(table)} ({cols}) USING parquet{loc}")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)}").where("col_name = 'Location'").collect()
    if not rows:
        raise LoadRejected(f"{table} has no storage location")
    return rows[0]["data_type"]


def _parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def _loads_root(location: str) -> str:
    """The folder of all loads beside the table's first location, however often it has been replaced."""
    parent = _parent(location)
    return parent if parent.endswith("/_loads") else f"{parent}/_loads"


def _points_elsewhere(spark: SparkSession, table: str, run: str) -> bool:
    """True only if the catalog confirms that the table does not read the load ``run``."""
    try:
        return not table_location(spark, table).rstrip("/").endswith(run)
    except Exception:  # unconfirmed: the folder may hold the published rows
        return False


def _delete_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a staging directory this run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def check_destination(spark: SparkSession, table: str, width: int) -> None:
    """The destination must exist (checked by its qualified name) and be the report shape."""
    if not spark.catalog.tableExists(table):
        raise LoadRejected(f"destination table {table} does not exist")
    cols = spark.table(table).columns
    if cols != report_column_names(width):
        raise LoadRejected(f"{table} is not a {width}-column report table: {cols}")


def check_width(df: DataFrame, width: int) -> None:
    n = len(df.columns)
    if not 1 <= n <= width:
        raise LoadRejected(f"result has {n} columns; a load takes 1 to {width}")


def checked_load(spark: SparkSession, df: DataFrame, table: str, width: int = REPORT_WIDTH) -> DataFrame:
    """Admit ``df`` for loading into ``table`` or raise ``LoadRejected``.

    Destination and width need no job.  Emptiness needs one: this standalone
    check runs ``isEmpty``; ``export`` instead learns it from the staged write.
    """
    check_destination(spark, table, width)
    check_width(df, width)
    if df.isEmpty():
        raise LoadRejected("result has no rows")
    return df


def export(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    mode: str = REPLACE,
    header: bool = True,
    width: int = REPORT_WIDTH,
) -> LoadCount:
    """Publish a query result into an all-text report table.

    Returns the result's width and the rows written (header included), counted
    from the staged files rather than by running the query again.
    """
    if mode not in (APPEND, REPLACE):
        raise ValueError(f"mode must be '{APPEND}' or '{REPLACE}', not {mode!r}")
    check_destination(spark, table, width)
    check_width(df, width)

    names = list(df.columns)
    body = positional_columns(stringify(df))
    shaped = null_pad(with_header(body, names) if header else body, width)

    run = uuid.uuid4().hex
    staging = f"{_loads_root(table_location(spark, table))}/{run}"
    switching = False
    try:
        shaped.write.mode("errorifexists").parquet(staging)
        # Counting the staged files reads their footers only, not the query again.
        rows_loaded = spark.read.parquet(staging).count()
        data_rows = rows_loaded - (1 if header else 0)
        if data_rows == 0:
            raise LoadRejected("result has no rows; the report table is unchanged")
        if mode == REPLACE:
            switching = True
            spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{staging}'")
            spark.sql(f"REFRESH TABLE {quote_name(table)}")
        else:
            spark.read.parquet(staging).write.insertInto(table)
            _delete_own_dir(spark, staging)
    except BaseException:
        if not switching or _points_elsewhere(spark, table, run):
            _delete_own_dir(spark, staging)
        raise
    return LoadCount(columns=len(names), rows_loaded=int(rows_loaded), data_rows=int(data_rows))


def sink_append(spark: SparkSession, df: DataFrame, table: str, header: bool = False) -> LoadCount:
    """Add rows to the report table, keeping what is there; reruns duplicate."""
    return export(spark, df, table, mode=APPEND, header=header)


def sink_replace(spark: SparkSession, df: DataFrame, table: str, header: bool = False) -> LoadCount:
    """Full refresh: the table keeps its definition and holds only the new rows."""
    return export(spark, df, table, mode=REPLACE, header=header)
