"""Near-duplicate documents: MinHash banding with sequential Bayesian verification.

Documents are compared as sets of five-word shingles.  A document's signature
holds the minima of its set under many permutations.  Bands of a few minima are
bucket keys, and documents that share a bucket are candidates.  Their
signatures are compared a batch of minima at a time; a pair is given up as soon
as the posterior chance that its similarity reaches the threshold falls below
the accepted chance of a miss.  What survives is verified on the full sets.

Exact copies of a set are represented by one document throughout, so large
groups of copies cost nothing in the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.pairwise import in_blocks, merged_labels, whole_blocks
from relaydesk.llm.tables import components, keeps_only_result, read_corpus_table, stored
from relaydesk.llm.words import mixed, shingle_sets, slices


@dataclass(frozen=True)
class Banding:
    """Similarity threshold and the signature layout that finds it.

    A pair at the threshold misses every band with chance
    ``(1 - threshold ** rows) ** bands``: 1e-5 for the defaults.  ``miss`` is
    the posterior chance below which a comparison stops.
    """

    threshold: float = 0.85
    bands: int = 20
    rows: int = 5
    batch: int = 20
    miss: float = 1e-5

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def least_matches(self) -> list[tuple[int, int]]:
        """(minima compared, fewest matches to go on) after each batch, from a uniform prior on the similarity."""
        out = []
        for n in range(self.batch, self.minima + 1, self.batch):
            tail, m = 0.0, -1
            while tail < self.miss:  # chance of similarity >= threshold given m matches of n
                m += 1
                tail += math.comb(n + 1, m) * self.threshold**m * (1 - self.threshold) ** (n + 1 - m)
            out.append((n, m))
        return out


# Documents of a corpus are copies from this similarity on; a pair at it misses every band with chance 1e-5.
CORPUS_COPIES = Banding(threshold=0.8, bands=30, batch=30)

SIGNED = "id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def signatures(docs: DataFrame, banding: Banding) -> DataFrame:
    """One row per document (id, text): set size, set fingerprint, signature (low byte of each minimum) and band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(71)
        factor = rng.integers(0, 2**32, banding.minima, dtype=np.uint32) | np.uint32(1)
        flip = rng.integers(0, 2**32, banding.minima, dtype=np.uint32)
        for part in slices(batches, "text"):
            sets, bounds = shingle_sets(part.column("text"))
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            minima = np.zeros((len(n), banding.minima), np.uint32)
            set_a, set_b = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
            if len(full):
                at = bounds[:-1][full]
                short = (sets >> np.uint64(32)).astype(np.uint32)
                for k in range(banding.minima):
                    minima[full, k] = np.minimum.reduceat((short ^ flip[k]) * factor[k], at)
                set_a[full] = np.add.reduceat(mixed(sets ^ np.uint64(0xA5)), at)
                set_b[full] = np.add.reduceat(mixed(sets ^ np.uint64(0x5A)), at)
            scrambled = mixed(minima.astype(np.uint64) + np.arange(banding.minima, dtype=np.uint64) * np.uint64(1 << 32))
            keys = mixed(scrambled.reshape(len(n), banding.bands, banding.rows).sum(2, dtype=np.uint64))
            small = mixed(minima.astype(np.uint64)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(n, pa.int64()),
                    pa.array(set_a.view(np.int64)),
                    pa.array(set_b.view(np.int64)),
                    pa.array([row.tobytes() for row in small], pa.binary()),
                    pa.ListArray.from_arrays(
                        np.arange(len(n) + 1, dtype=np.int32) * banding.bands, pa.array(keys.ravel().view(np.int64))
                    ),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "signature", "bands"],
            )

    return docs.select("id", "text").mapInArrow(sign, SIGNED)


def signature_rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def likely(signed: np.ndarray, banding: Banding, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of signature rows still may reach the threshold after all batches."""
    alive = np.arange(len(a))
    matches = np.zeros(len(a), np.int64)
    before = 0
    for upto, least in banding.least_matches():
        matches[alive] += (signed[a[alive], before:upto] == signed[b[alive], before:upto]).sum(1)
        alive = alive[matches[alive] >= least]
        before = upto
    out = np.zeros(len(a), bool)
    out[alive] = True
    return out


def links(table: pa.Table, label: np.ndarray) -> pa.RecordBatch:
    ids = table.column("id").to_numpy()
    own = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(ids[own], pa.int64()), pa.array(ids[label[own]], pa.int64())], names=["a", "b"])


def likely_links(signed: DataFrame, banding: Banding) -> DataFrame:
    """Edges (a, b) that connect every two candidates whose signatures may reach the threshold."""
    keys = signed.select("id", F.explode("bands").alias("band"))
    meeting = stored(in_blocks(keys, "band", "id").select("id", "block"))
    rows = meeting.join(signed.select("id", "n_shingles", "signature"), "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            signed_rows = signature_rows(table.column("signature"), banding.minima)
            label = merged_labels(
                table.column("block").to_numpy(),
                table.column("n_shingles").to_numpy(),
                banding.threshold,
                lambda a, b: likely(signed_rows, banding, a, b),
            )
            yield links(table, label)

    by_block = rows.repartition("block").sortWithinPartitions("block", "n_shingles")
    return by_block.mapInArrow(compare, "a long, b long")


def verified_links(docs: DataFrame, signed: DataFrame, groups: DataFrame, banding: Banding) -> DataFrame:
    """Edges (a, b) of true links that connect each group (node, component) as far as it is connected."""
    members = stored(in_blocks(groups.select(F.col("node").alias("id"), "component"), "component", "id").select("id", "block"))
    wanted = stored(members.select("id").distinct())
    texts = docs.select("id", "text").join(wanted, "id")
    known = signed.select("id", "n_shingles", "signature")
    rows = members.join(texts, "id").join(known, "id")
    percent = round(100 * banding.threshold)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches, least_rows=256):
            sets, ends = [], []
            for part in slices(iter(table.select(["text"]).to_batches()), "text"):
                found, bounds = shingle_sets(part.column("text"))
                sets += [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            signed_rows = signature_rows(table.column("signature"), banding.minima)

            def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                out = likely(signed_rows, banding, a, b)
                for k in np.flatnonzero(out).tolist():
                    x, y = sets[a[k]], sets[b[k]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    out[k] = 100 * both >= percent * (len(x) + len(y) - both)
                return out

            label = merged_labels(table.column("block").to_numpy(), table.column("n_shingles").to_numpy(), banding.threshold, linked)
            yield links(table, label)

    by_block = rows.repartition("block").sortWithinPartitions("block", "n_shingles")
    return by_block.mapInArrow(verify, "a long, b long")


@keeps_only_result
def near_duplicate_groups(docs: DataFrame, banding: Banding = Banding()) -> DataFrame:
    """Groups of near-duplicates of ``docs`` (id long, text string; other columns are ignored).

    Returns id, n_shingles (size of the shingle set) and component_id: the
    smallest id that can be reached over links of the threshold similarity,
    the document's own id if there are none.  A document with null text, or
    without words, has an empty set and is linked with nothing.  Equal texts
    are linked whatever their length.  Ids are unique and not null.
    """
    docs = docs.select("id", "text")
    signed = stored(signatures(docs, banding))
    same_set = ["set_a", "set_b", "n_shingles"]
    first = stored(signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first_id")))
    distinct = stored(signed.join(first.select(F.col("first_id").alias("id")), "id", "left_semi"))
    candidates = components(likely_links(distinct, banding))
    found = components(verified_links(docs, distinct, candidates, banding))
    grouped = signed.select("id", *same_set).join(first, same_set, "left")
    placed = grouped.join(found, F.col("first_id") == F.col("node"), "left")
    return placed.select("id", "n_shingles", F.coalesce("component", "first_id", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its near-duplicate group; the first document of each group is kept."""
    docs = read_corpus_table(spark, base, "documents").select(F.col("doc_id").alias("id"), "text")
    groups = near_duplicate_groups(docs).withColumnRenamed("id", "doc_id")
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group at least 80% alike, all columns as they are.

    Rows that repeat a doc_id are compared as one document, and all of them
    stay or go together.  Rows without a doc_id are not compared and stay.
    """
    ids = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(F.min("text").alias("text"))
    copies = near_duplicate_groups(ids, CORPUS_COPIES).where("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
