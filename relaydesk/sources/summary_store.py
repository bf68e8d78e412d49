"""A keyed summary table updated batch by batch, each batch applied once.

The table lives in a folder of immutable versions plus a ledger:

    <root>/versions/<n>-<token>/day=<date>/   the days that a batch changed
    <root>/ledger/<period>/                   one row per applied batch: its id, version and days
    <root>/arrived/<n>-<token>/               a batch while it is applied

Applying a batch reads the days that it touches, combines them with it (``add``
sums counters per key, ``replace`` overwrites the counters of the keys in the
batch), writes these days as a new version and then appends the ledger row,
which is the commit.  Days that a batch doesn't touch stay where they are.  A
batch id already in the ledger is skipped, so a retried or restarted batch
never counts twice; a version left by a stopped run has no ledger row and is
never read.  Grouping keys may be NULL and are matched null-safely.

The ledger is read whole for every batch.  Each period of it starts with all
rows of the one before in one file, so only few files are ever read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ADD = "add"
REPLACE = "replace"

# Batches whose ledger rows lie in files of their own before they are put together.
BATCHES_PER_PERIOD = 64

_LEDGER_SCHEMA = StructType(
    [StructField("batch_id", StringType()), StructField("version", StringType()), StructField("days", ArrayType(StringType()))]
)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet; any other failure is a real one."""
    return error.getCondition() == "PATH_NOT_FOUND"


class SummaryStore:
    """``time`` names the key column whose day decides where a row is kept."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], counter: str, schema: StructType, time: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.counter = counter
        self.schema = schema
        self.time = time
        self.day = F.coalesce(F.to_date(time).cast("string"), F.lit("none"))

    def _ledger(self) -> tuple[int, list[tuple[str, str, list[str]]]]:
        """The newest period that was written to its end, and its rows: those of all batches so far."""
        paths = self.spark._jvm.org.apache.hadoop.fs
        folder = paths.Path(f"{self.root}/ledger")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        periods = [p.getPath() for p in files.listStatus(folder)] if files.exists(folder) else []
        newest = max((int(p.getName()) for p in periods if files.exists(paths.Path(p, "_SUCCESS"))), default=None)
        if newest is None:
            return 0, []
        rows = self.spark.read.schema(_LEDGER_SCHEMA).parquet(f"{self.root}/ledger/{newest:06d}").collect()
        return newest, sorted(((r.batch_id, r.version, r.days) for r in rows), key=lambda r: r[1])

    def applied(self, batch_id: str) -> bool:
        return any(b == batch_id for b, *_ in self._ledger()[1])

    def _stored(self, ledger: Sequence[tuple[str, str, Sequence[str]]], days: Sequence[str] | None = None) -> DataFrame:
        """The newest version of every day, or of ``days``."""
        newest = {day: version for _, version, changed in ledger for day in changed}
        paths = [f"{self.root}/versions/{version}/day={day}" for day, version in newest.items() if days is None or day in days]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        """All committed rows, or an empty table."""
        return self._stored(self._ledger()[1])

    def _combine(self, current: DataFrame, batch: DataFrame, mode: str) -> DataFrame:
        if mode == ADD:
            both = current.unionByName(batch)
            total = F.sum(self.counter).cast(self.schema[self.counter].dataType).alias(self.counter)
            return both.groupBy(*self.keys).agg(total)
        if mode == REPLACE:
            same = reduce(lambda a, b: a & b, [current[k].eqNullSafe(batch[k]) for k in self.keys])
            untouched = current.join(batch, same, "left_anti")
            return untouched.unionByName(batch)
        raise ValueError(f"unknown mode {mode!r}")

    def apply(self, batch: DataFrame, batch_id: str, mode: str = ADD) -> bool:
        """Apply ``batch`` under ``batch_id`` once; returns False when it was applied before."""
        period, ledger = self._ledger()
        if any(b == batch_id for b, *_ in ledger):
            return False
        version = f"{len(ledger):010d}-{uuid.uuid4().hex[:8]}"
        # The batch is used several times; written first, a stream's state is computed only once for it.
        arrived = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/arrived/{version}")
        try:
            batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(arrived.toString())
            batch = self.spark.read.schema(self.schema).parquet(arrived.toString())
            days = sorted(r[0] for r in batch.select(self.day).distinct().collect())
            merged = self._combine(self._stored(ledger, days), batch, mode)
            by_day = merged.withColumn("day", self.day).repartition("day")
            by_day.write.partitionBy("day").parquet(f"{self.root}/versions/{version}")
        finally:
            arrived.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(arrived, True)
        new = [(batch_id, version, days)]
        if len(ledger) // BATCHES_PER_PERIOD > period:
            period, new = period + 1, [*ledger, *new]
        rows = self.spark.createDataFrame(new, _LEDGER_SCHEMA).coalesce(1)
        rows.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{self.root}/ledger/{period:06d}")
        return True
