"""Source tables read from, and reports loaded into, a relational database over JDBC.

Reading: the small tables (tenants, gateways) come in one partition; the
large result and request tables are extracted in parallel by one connection
per key range.  Their keys are UUID text, so the ranges split the text key
space on its leading characters: ``id < '1'``, ``'1' <= id < '2'``, …,
``id >= 'f'`` and ``id IS NULL``.  The ranges cover every possible value
exactly once in any collation, so no row is lost or read twice whatever
the key looks like; with canonical lower-case UUIDs they are also even.

Loading: the shaped report rows (text, positional names, optional header,
NULL padding) are inserted by the executors into a staging table of their
own, in parallel batches.  One database transaction on the driver then
publishes them — for *replace* it deletes the destination's rows and copies
the staged ones in, for *append* it only copies — and drops the staging
table.  A failed load rolls back and leaves the destination as it was.  The
destination must exist; it is never created.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from relaydesk.operators.shaping import REPORT_WIDTH, shape_for_report
from relaydesk.sources.report_sink import APPEND, REPLACE, LoadRejected
from relaydesk.sources.tables import APP, GATEWAY, REQUEST, RESULT, SCHEMAS, SourceTables

HEX_DIGITS = "0123456789abcdef"


def key_range_predicates(column: str, depth: int = 1) -> list[str]:
    """WHERE clauses splitting a text key into disjoint ranges that cover every value.

    ``depth`` 1 gives 17 ranges (16 hex leading characters and NULL), 2 gives 257.
    """
    if depth not in (1, 2):
        raise ValueError("depth must be 1 or 2")
    bounds = [a + b for a in HEX_DIGITS for b in HEX_DIGITS][1:] if depth == 2 else list(HEX_DIGITS[1:])
    preds = [f"{column} < '{bounds[0]}'"]
    preds += [f"{column} >= '{lo}' AND {column} < '{hi}'" for lo, hi in zip(bounds, bounds[1:])]
    preds += [f"{column} >= '{bounds[-1]}'", f"{column} IS NULL"]
    return preds


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    predicates: list[str] | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """A database table as a DataFrame, one partition per predicate when given."""
    props = {"fetchsize": str(fetchsize), **properties}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Columns in the declared order and types, whatever the database's spelling of them."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def jdbc_source_tables(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    schema: str | None = None,
    depth: int = 1,
) -> SourceTables:
    """The four report tables read over JDBC; results and requests in parallel key ranges."""

    def name(t: str) -> str:
        return f"{schema}.{t}" if schema else t

    ranges = key_range_predicates("id", depth)
    return SourceTables(
        results=_conform(read_jdbc_table(spark, url, name(RESULT), properties, ranges), RESULT),
        gateways=_conform(read_jdbc_table(spark, url, name(GATEWAY), properties), GATEWAY),
        tenants=_conform(read_jdbc_table(spark, url, name(APP), properties), APP),
        requests=_conform(read_jdbc_table(spark, url, name(REQUEST), properties, ranges), REQUEST),
    )


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, props)


def destination_width(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> int:
    """Number of columns of an existing destination table; ``LoadRejected`` if it is missing."""
    try:
        probe = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=dict(properties))
    except Exception as missing:
        raise LoadRejected(f"destination table {table} does not exist") from missing
    return len(probe.columns)


def export_jdbc(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = REPLACE,
    header: bool = True,
    batchsize: int = 10_000,
    num_partitions: int = 8,
) -> int:
    """Load ``df`` into the all-text table ``table``; returns the records loaded, header included."""
    if mode not in (APPEND, REPLACE):
        raise ValueError(f"mode must be '{APPEND}' or '{REPLACE}', not {mode!r}")
    width = destination_width(spark, url, table, properties)
    if width != REPORT_WIDTH:
        raise LoadRejected(f"{table} has {width} columns; a report table has {REPORT_WIDTH}")
    if not 1 <= len(df.columns) <= width:
        raise LoadRejected(f"result has {len(df.columns)} columns; a load takes 1 to {width}")
    shaped = shape_for_report(df, header, width)
    stage = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    writer_props = {**properties, "batchsize": str(batchsize), "numPartitions": str(num_partitions)}
    shaped.repartition(num_partitions).write.jdbc(url, stage, mode="errorifexists", properties=writer_props)
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        rs = stmt.executeQuery(f"SELECT COUNT(*) FROM {stage}")
        rs.next()
        loaded = int(rs.getLong(1))
        if loaded - (1 if header else 0) <= 0:
            raise LoadRejected("result has no rows; the report table is unchanged")
        if mode == REPLACE:
            stmt.executeUpdate(f"DELETE FROM {table}")
        cols = ", ".join(f"column{i}" for i in range(1, width + 1))
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}")
        conn.commit()
    except BaseException:
        conn.rollback()
        raise
    finally:
        # The staging table was created by this load; drop it whatever happened.
        conn.setAutoCommit(True)
        conn.createStatement().executeUpdate(f"DROP TABLE {stage}")
        conn.close()
    return loaded
