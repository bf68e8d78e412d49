"""Intermediate tables and graph components shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.session import work_root


# Paths of the tables that the running function has stored so far.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)
# Makes Spark delete a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: an executor lost later costs a re-read, not a
    recomputation.  Unlike ``checkpoint()`` the re-read table carries no
    partitioning, so the planner stays free to split skewed join partitions.
    The shuffle files of the query are deleted once its result is written.
    """
    path = f"{work_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(path)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_only_result(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the table that ``function`` returns, and delete all others that it stored on the way."""

    @wraps(function)
    def run(*args, **kwargs) -> DataFrame:
        made: list[str] = []
        token = _made.set(made)
        try:
            result = stored(function(*args, **kwargs))
        finally:
            _made.reset(token)
        outer = _made.get()
        if outer is not None:
            outer.append(made[-1])
        spark = result.sparkSession
        for path in made[:-1]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    return run


@keeps_only_result
def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b long): (node, component), component the smallest node.

    Every node points to its smallest neighbour, the pointers are followed to
    their ends, and the edges are redrawn between the ends until none is left.
    The number of nodes at least halves each time.  Only joins and
    pre-aggregated minima are used, so a node with very many edges is spread
    over tasks.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        up = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("top")))
        while True:
            ends = up.select(F.col("node").alias("mid"), F.col("top").alias("end"))
            further = stored(up.join(ends, F.col("top") == F.col("mid")).select("node", F.col("end").alias("top"), (F.col("end") != F.col("top")).alias("moved")))
            up = further.select("node", "top")
            if further.where("moved").isEmpty():
                break
        if labels is None:
            labels = up.select("node", F.col("top").alias("component"))
        else:
            moved = labels.join(up.withColumnRenamed("node", "component"), "component", "left")
            labels = stored(moved.select("node", F.coalesce("top", "component").alias("component")))
        end_a = up.select(F.col("node").alias("a"), F.col("top").alias("ta"))
        end_b = up.select(F.col("node").alias("b"), F.col("top").alias("tb"))
        redrawn = edges.join(end_a, "a").join(end_b, "b").where("ta <> tb")
        edges = stored(redrawn.select(F.greatest("ta", "tb").alias("a"), F.least("ta", "tb").alias("b")).distinct())
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
