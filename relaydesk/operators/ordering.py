"""Total ordering with 1-based positions, without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task.  Here the sort is a range-partitioned ``orderBy``; each row is tagged
with its partition and its place inside it, and the sorted rows are written
once to the shared checkpoint folder so the range bounds (sampled at run
time) cannot differ between the two passes that follow.  A per-partition
row count — one row per partition — gives each partition's offset through a
running sum, and that tiny table is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaydesk.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition id above the low 33 bits.
_ROW_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``name`` column, returned in that order.

    ``order`` must be a total order (end it with a unique key) for positions
    to be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    positioned = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + F.lit(1)).cast("int")
    )
    return positioned.drop("_part", "_mid", "_offset").orderBy(name)
