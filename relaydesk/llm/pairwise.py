"""Comparing the rows of a group with each other inside tasks, for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaydesk.llm.tables import stored

BLOCK_ROWS = 128


def in_blocks(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Rows of groups with two or more members, with column ``block``; any two members meet in some block.

    A small group is one block.  A larger one is dealt into parts by
    ``spread_by``, and every two parts make a block.  Parts grow with the
    square root of the group, so neither the rows of a block nor the copies of
    a row grow in proportion to it, and no task gets a whole large group.
    """
    sizes = stored(df.groupBy(F.col(key).alias("_group")).agg(F.count("*").alias("_rows")).where("_rows > 1"))
    part_rows = F.greatest(F.lit(float(BLOCK_ROWS)), 4 * F.sqrt("_rows"))
    parts = F.when(F.col("_rows") <= 2 * BLOCK_ROWS, F.lit(1)).otherwise(F.ceil(F.col("_rows") / part_rows)).cast("int")
    own = F.pmod(F.xxhash64(spread_by), F.col("_parts")).cast("int")
    dealt = df.join(sizes, F.col(key) == F.col("_group")).withColumn("_parts", parts).withColumn("_own", own)
    spread = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    # With several parts, members of one part also meet in the blocks that the part shares.
    useful = (F.col("_parts") == 1) | (F.col("_own") != F.col("_other"))
    return spread.where(useful).withColumn("block", F.xxhash64(key, low, high)).drop("_group", "_rows", "_parts", "_own", "_other")


def whole_blocks(batches: Iterator[pa.RecordBatch], key: str = "block", least_rows: int = 4096) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no block is cut."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            rows = table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def merged_labels(
    key: np.ndarray, size: np.ndarray, least_ratio: float, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """For each row the first row that it is connected with, through links within its block.

    Rows are sorted by ``key`` and ``size``.  Row i is compared with row i + 1,
    i + 2 and so on, all i at once, until their sizes differ too much for a
    link.  Pairs that are already connected are passed over, since only the
    connection counts.
    """
    n = len(key)
    label = np.arange(n)
    starts = np.searchsorted(key, key, "left")
    ends = np.searchsorted(key, key, "right")
    near, lag = np.arange(n), 1
    while True:
        near = near[near + lag < ends[near]]
        near = near[size[near] >= least_ratio * size[near + lag] - 1e-9]
        if not len(near):
            return label
        open_pairs = near[label[near] != label[near + lag]]
        if len(open_pairs):
            for i in open_pairs[linked(open_pairs, open_pairs + lag)].tolist():
                a, b = sorted((label[i], label[i + lag]))
                if a != b:
                    part = label[starts[i] : ends[i]]
                    part[part == b] = a
        lag += 1
