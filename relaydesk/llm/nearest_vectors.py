"""Nearest neighbours by inner product with cross-polytope hashing.

A table turns vectors by three rounds of random signs and a Hadamard transform,
and files each under the signed axis that it then lies closest to.  The larger
the collection, the more such turns are joined into one key, so that a key
holds about as many vectors as before.  A query looks up its closest keys in
every table.  What it finds is ranked by the exact inner product.  The first
table is looked up first; from the others a query takes only what would still be
among its nearest.  Vectors are filed by direction, apart for each range of norms, so a long vector is found as
well as a short one.  A query that finds too few is compared with all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaydesk.llm.tables import read_corpus_table, stored

AXIS_BITS = 16


@dataclass(frozen=True)
class Polytopes:
    """``tables`` hash tables with about ``key_rows`` vectors to a key.

    ``probes`` keys are looked up in a table of single axes, more in deeper
    ones.  Keys that differ in their last turn only are compared in one group;
    groups of more than ``part_rows`` vectors are split over tasks, into parts
    that grow with the square root of the group.
    """

    tables: int = 8
    probes: int = 12
    key_rows: int = 8192
    part_rows: int = 16384
    seed: int = 11

    def axes(self, size: int, rows: int) -> list[int]:
        """Signed axes of each turn that makes up a key, for vectors of ``size`` components (a power of two)."""
        out, left = [2 * size], rows / self.key_rows / (2 * size)
        while left > 1:
            out.append(min(2 * size, 1 << math.ceil(math.log2(left))))
            left /= out[-1]
        return out

    def deeper_probes(self, axes: list[int]) -> int:
        """A true neighbour's key lies further down a query's list the more keys there are."""
        return math.ceil(self.probes * math.prod(axes[1:]) ** (2 / 3))


def turned(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of ``x`` after each round of signs and a Hadamard transform; the scale doesn't matter."""
    size = signs.shape[1]
    out = np.zeros((len(x), size))
    out[:, : x.shape[1]] = x
    for flips in signs:
        out *= flips
        half = 1
        while half < size:
            pairs = out.reshape(len(x), -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(x), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def closest_keys(x: np.ndarray, signs: np.ndarray, axes: list[int], n: int) -> np.ndarray:
    """The ``n`` closest keys of each row of ``x``, the closest first; ``signs`` has three rounds for every turn."""
    keys, near = np.zeros((len(x), 1), np.int64), np.zeros((len(x), 1))
    for flips, count in zip(signs, axes):
        lies = turned(x, flips)[:, : count // 2]
        both = np.concatenate((lies, -lies), 1)
        axis = np.argsort(-both, 1, kind="stable")[:, :n]
        near = (near[:, :, None] + np.take_along_axis(both, axis, 1)[:, None]).reshape(len(x), -1)
        keys = (keys[:, :, None] * count + axis[:, None]).reshape(len(x), -1)
        best = np.argsort(-near, 1, kind="stable")[:, :n]
        keys, near = np.take_along_axis(keys, best, 1), np.take_along_axis(near, best, 1)
    return keys


def filed(vectors: DataFrame, index: Polytopes, rows: int, probing: bool) -> DataFrame:
    """``vectors`` (id, vector, norm_range) with their ``keys``: the closest one of every table, or all to look up.

    The last turn's axis is in a key's lowest ``AXIS_BITS``; what is above names its group.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                part = whole.slice(at, 512)
                lengths = part.column("vector").value_lengths().to_numpy()
                for length in np.unique(lengths).tolist():
                    own = part.filter(pa.array(lengths == length))
                    x = own.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(float)
                    x = x / np.linalg.norm(x, axis=1, keepdims=True)
                    size = 1 << max(1, length - 1).bit_length()
                    axes = index.axes(size, rows)
                    n = index.deeper_probes(axes) if probing else 1
                    signs = np.random.default_rng([index.seed, size]).choice((-1.0, 1.0), (index.tables, len(axes), 3, size))
                    keys = np.stack([closest_keys(x, signs[t], axes, n) for t in range(index.tables)], 1)
                    group = keys // axes[-1] * index.tables + np.arange(index.tables)[:, None]
                    keys = ((group << AXIS_BITS) + keys % axes[-1]).reshape(len(x), -1)
                    lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
                    yield pa.RecordBatch.from_arrays([*own.columns, lists], names=[*own.schema.names, "keys"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(file, f"id long, vector {kind}, norm_range int, keys array<long>")


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Of each row of ``x`` with the same row of ``y``, added up component by component: a pair has one score wherever it is compared."""
    out = np.zeros(len(x))
    for a, b in zip(x.T, y.T):
        out += a * b
    return out


def compared(vectors: DataFrame, queries: DataFrame, key: list[str], k: int) -> DataFrame:
    """(query_id, id, score) of the ``k`` nearest for each query in each group of equal ``key`` columns.

    A query is compared with the vectors whose ``axis`` is among its ``axes``.
    Those that score less than its ``least`` are left out.
    """

    def compare(found: pa.Table, asking: pa.Table) -> pa.Table:
        if not found.num_rows or not asking.num_rows:
            return pa.table({"query_id": np.empty(0, np.int64), "id": np.empty(0, np.int64), "score": np.empty(0)})
        found = found.sort_by("axis")
        ids, x = found.column("id").to_numpy(), np.stack(found.column("vector").to_numpy()).astype(float)
        query_ids, y = asking.column("query_id").to_numpy(), np.stack(asking.column("vector").to_numpy()).astype(float)
        axes = asking.column("axes").combine_chunks()
        by_axis = np.argsort(axes.flatten().to_numpy(), kind="stable")
        wanted, asks = axes.flatten().to_numpy()[by_axis], np.repeat(np.arange(len(y)), axes.value_lengths().to_numpy())[by_axis]
        # Matrix products round in their own way: whatever is this close to the k-th is kept until exact scores decide.
        slack = 1e-12 * np.linalg.norm(y, axis=1) * np.linalg.norm(x, axis=1).max()
        asked_for = asking.column("least").to_numpy()
        least = asked_for.copy()
        near = []
        for axis, start, count in zip(*np.unique(found.column("axis").to_numpy(), return_index=True, return_counts=True)):
            own = slice(start, start + count)
            asked = asks[np.searchsorted(wanted, axis) : np.searchsorted(wanted, axis, "right")]
            step = max(1, (1 << 21) // count)
            for some in (asked[at : at + step] for at in range(0, len(asked), step)):
                scores = y[some] @ x[own].T
                scores[query_ids[some][:, None] == ids[own]] = -np.inf
                if count > k:
                    least[some] = np.maximum(least[some], np.partition(scores, count - k, 1)[:, count - k])
                row, column = np.nonzero((scores >= (least - slack)[some][:, None]) & (scores > -np.inf))
                near.append((some[row], start + column))
        query, at = map(np.concatenate, zip((np.empty(0, np.int64),) * 2, *near))
        score = np.concatenate([np.empty(0), *(inner_products(y[query[n : n + 65536]], x[at[n : n + 65536]]) for n in range(0, len(at), 65536))])
        enough = score >= asked_for[query]
        query, at, score = query[enough], at[enough], score[enough]
        order = np.lexsort((ids[at], -score, query))
        ordered = query[order]
        best = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
        return pa.table({"query_id": query_ids[query[best]], "id": ids[at[best]], "score": score[best]})

    asked = queries.select(F.col("id").alias("query_id"), "vector", "axes", "least", *[F.col(c).alias(f"asking_{c}") for c in key])
    pairs = vectors.select("id", "vector", "axis", *key).groupBy(*key).cogroup(asked.groupBy(*[f"asking_{c}" for c in key]))
    return pairs.applyInArrow(compare, "query_id long, id long, score double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, index: Polytopes = Polytopes()) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` (both id long, vector array of numbers).

    Returns query_id, rank (from 1), id and score: the inner product in double
    precision.  Larger scores come first, then smaller ids; a query is not its
    own neighbour.  With ``k`` candidates or fewer, all of them are returned.
    Null, empty and zero vectors, and those with a null or non-finite
    component, take no part on either side.  Only vectors of equal length are
    compared.  Rows that repeat an id and vector count once.
    """
    single = all(df.schema["vector"].dataType.simpleString() == "array<float>" for df in (vectors, queries))

    def usable(df: DataFrame) -> DataFrame:
        numbers = df.select("id", F.col("vector").cast("array<float>" if single else "array<double>").alias("vector"))
        numbers = numbers.where("id IS NOT NULL AND size(vector) > 0")
        finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        largest = F.array_max(F.transform("vector", lambda v: F.abs(v).cast("double")))
        sound = numbers.where(finite).withColumn("_largest", largest).where("_largest > 0")
        # Scaled by the largest component, so that squares of very small or large ones stay in range.
        squares = F.aggregate("vector", F.lit(0.0), lambda a, v: a + (v / F.col("_largest")) * (v / F.col("_largest")))
        norm_range = F.round(4 * (F.log2("_largest") + F.log2(squares) / 2)).cast("int")
        return sound.select("id", "vector", norm_range.alias("norm_range")).distinct()

    # Of equal vectors, only those with the smallest ids can be among the k nearest.
    by_id = Window.partitionBy("vector").orderBy("id")
    data = usable(vectors).withColumn("_copy", F.row_number().over(by_id)).where(F.col("_copy") <= k + 1).drop("_copy")
    data = stored(data)
    rows = data.count()
    ranges = [r[0] for r in data.select("norm_range").distinct().collect()]  # at most a few thousand: four per power of two
    group, axis = (lambda k: F.shiftright(k, AXIS_BITS)), (lambda k: k.bitwiseAND((1 << AXIS_BITS) - 1).cast("int"))
    data_keys = stored(filed(data, index, rows, probing=False)).withColumn("_key", F.explode("keys")).withColumn("length", F.size("vector"))
    data_keys = data_keys.withColumn("key", group(F.col("_key"))).withColumn("axis", axis(F.col("_key"))).drop("keys", "_key")
    asking = stored(usable(queries))
    asked = stored(filed(asking.repartition(1 + rows // 4096), index, rows, probing=True)).withColumn("key", F.explode(F.array_distinct(F.transform("keys", group))))
    own = F.filter("keys", lambda k: group(k) == F.col("key"))
    asked = asked.withColumn("axes", F.transform(own, axis)).withColumn("length", F.size("vector")).drop("keys")
    asked = asked.withColumn("norm_range", F.explode(F.array(*map(F.lit, ranges)).cast("array<int>")))

    key = ["key", "length", "norm_range"]
    crowded = data_keys.groupBy(*key).agg(F.ceil(F.count("*") / F.greatest(F.lit(index.part_rows), 64 * F.sqrt(F.count("*")))).cast("int").alias("parts")).where("parts > 1")
    crowded = stored(crowded)
    parts = F.coalesce("parts", F.lit(1))
    data_keys = data_keys.join(crowded, key, "left").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    asked = asked.join(crowded, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    # The k-th best score from the first table bounds what the others can add, however many parts they have.
    anything = F.lit(float("-inf"))
    in_first = F.pmod("key", F.lit(index.tables)) == 0
    first = stored(compared(data_keys.where(in_first), asked.where(in_first).withColumn("least", anything), [*key, "part"], k).distinct())
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    bounds = first.withColumn("_rank", F.row_number().over(by_score)).where(F.col("_rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("_bound"))
    rest = asked.where(~in_first).join(stored(bounds), "id", "left").withColumn("least", F.coalesce("_bound", anything)).drop("_bound")
    found = stored(first.union(compared(data_keys.where(~in_first), rest, [*key, "part"], k)).distinct())

    enough = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("_n")).where(F.col("_n") >= k)
    short = stored(asking.join(enough, "id", "left_anti"))
    n_short = short.count()
    if n_short:
        blocks, data_parts = 1 + n_short // index.part_rows, 1 + rows // (4 * index.part_rows)
        dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        everything = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        data, short = data.withColumn("axis", F.lit(0)), short.withColumn("axes", F.array(F.lit(0))).withColumn("least", anything)
        whole = data.withColumn("length", F.size("vector")).withColumn("part", dealt(data_parts)).withColumn("block", everything(blocks))
        left = short.withColumn("length", F.size("vector")).withColumn("part", everything(data_parts)).withColumn("block", dealt(blocks))
        found = found.union(compared(whole, left, ["length", "part", "block"], k)).distinct()
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(vectors, vectors.where("id % 20 = 0"))
    return found.withColumnRenamed("id", "vec_id")
