"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each word from the two before it.  Words that are frequent
among all documents are known by themselves, the others by their endings, so
that no word is unknown.  Every document is coded once, into blocks of word
codes; texts are not shuffled.  Trigrams of all trusted documents are counted
in shards.  A shard holds all trigrams with the same middle word, and so
everything that their smoothing needs.  A block asks the shards for the
trigrams that it holds, packed as sorted numbers, and gets their costs back to
score its documents.

All trusted documents train the model, and all of them set the thresholds.  So
that none is scored by a model that has seen it, they are dealt into parts, and
the documents of a part are scored without the trigrams of that part.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.tables import keeps_only_result, read_corpus_table, stored
from relaydesk.llm.words import Words, mixed, slices, word_hashes, words_of

CODE_BITS = 11
CODES = 1 << CODE_BITS
# Codes for the endings of less frequent words; 0 stands before a document's start, the rest are frequent words.
ENDINGS = 512
FREQUENT_WORDS = CODES - ENDINGS - 1
# Bits of a word's hash that choose the bucket in which it is counted first.
BUCKET_BITS = 16
BLOCK_BYTES = 32 << 20
# Words of a block whose trigrams are handled at once.
SLICE_WORDS = 1 << 18
LEAST_SHARDS = 32
# A model shard is copied for every so many blocks that ask it.
BLOCKS_PER_COPY = 4096
# Parts of the trusted documents, numbered from 1; part 0 is never left out.
PARTS = 5
# A document passes up to this quantile of its language's trusted perplexities ...
ACCEPTED_QUANTILE = 0.99
# ... widened by this factor, and more for short texts, whose perplexity varies by chance.
TOLERANCE = 1.1
SHORT_TEXT_WORDS = 2.0
# Languages with fewer trusted documents use the threshold over all languages.
LEAST_CALIBRATION = 20

# A trigram takes three codes; its document's part stands above them.
PART_AT = 3 * CODE_BITS
BLOCKS = "block long, ids array<long>, lengths binary, codes binary, n_codes long"
SHARDS = "shard int, block long, part int, n long, grams binary, counts binary"


def packed(values: np.ndarray) -> bytes:
    """Compressed integers: all first bytes, then all second bytes and so on."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = pa.decompress(data, n * width, "zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, n).T).view(kind).ravel()


def packed_sorted(numbers: np.ndarray) -> bytes:
    return packed(np.diff(numbers, prepend=0))


def unpacked_sorted(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpacked(data, n, "<i8"))


def model_words(column: pa.Array) -> Words:
    """Words of a text column; in scripts without spaces (U+3000 to U+DFFF) every character is one."""
    words = words_of(column)
    lead = np.flatnonzero((words.raw >= 0xE3) & (words.raw <= 0xED))
    if not len(lead):
        return words
    cuts = np.concatenate((lead, lead + 3))
    cuts = cuts[cuts < words.end[np.searchsorted(words.start, cuts, "right") - 1]]
    start = np.union1d(words.start, cuts)
    end = np.minimum(words.end[np.searchsorted(words.start, start, "right") - 1], np.append(start[1:], len(words.raw)))
    return Words(words.raw, start, end, np.searchsorted(start, np.append(words.start, len(words.raw) + 1)[words.row]))


def word_codes(words: Words, frequent: np.ndarray) -> np.ndarray:
    """Code of each word: its place among the ``frequent`` hashes, from 1, or its ending's."""
    hashed = word_hashes(words)
    order = np.argsort(frequent)
    ordered = frequent[order]
    last = [np.where(words.end - k >= words.start, words.raw[words.end - k], 0).astype(np.uint64) << np.uint64(8 * k) for k in (1, 2, 3)]
    ending = (mixed(last[0] | last[1] | last[2]) % np.uint64(ENDINGS)).astype(np.int64) + FREQUENT_WORDS + 1
    if not len(frequent):
        return ending
    at = np.minimum(np.searchsorted(ordered, hashed), len(ordered) - 1)
    return np.where(ordered[at] == hashed, order[at] + 1, ending)


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words of ``docs`` (text), the most frequent first.

    No word is more frequent than all words of its bucket together.  So the
    buckets are counted first, and then only the words of large ones.
    """
    kinds = pa.int64(), pa.int64()
    bucket_of = lambda hashed: (hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for part in slices(batches, "text"):
            total += np.bincount(bucket_of(word_hashes(model_words(part.column("text")))), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((at, total[at]), kinds)], names=["bucket", "n"])

    sizes = np.zeros(1 << BUCKET_BITS, np.int64)
    for row in docs.select("text").mapInArrow(count_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sizes[row["bucket"]] = row["n"]
    least = max(1, int(np.sort(sizes)[-2 * FREQUENT_WORDS]))
    while True:
        large = sizes >= least

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                hashed = word_hashes(model_words(part.column("text")))
                found, n = np.unique(hashed[large[bucket_of(hashed)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

        counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        top = counts.orderBy(F.col("n").desc(), "word").limit(FREQUENT_WORDS).collect()
        rarest = top[-1]["n"] if len(top) == FREQUENT_WORDS else 1
        if rarest >= least:  # all words that were not counted are rarer
            return np.array([r["word"] for r in top], np.int64).view(np.uint64)
        least = rarest


def grams(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The trigram that ends at each word, as an integer; words before a document's start are 0."""
    own = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = codes.astype(np.int64)
    for back in (1, 2):
        before = np.zeros(len(codes), np.int64)
        before[back:] = codes[:-back]
        before[own < back] = 0
        out |= before << (CODE_BITS * back)
    return out


def coded_blocks(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Blocks of word codes of ``docs`` (id, text), with each document's number of words."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, codes, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            joined = np.concatenate(codes)
            row = [uuid.uuid4().int >> 65], [np.concatenate(ids)], [np.concatenate(lengths).astype("<i4").tobytes()], [packed(joined)], [len(joined)]
            kinds = pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, kinds)], names=[c.split()[0] for c in BLOCKS.split(", ")])

        for part in slices(batches, "text"):
            words = model_words(part.column("text"))
            ids.append(part.column("id").to_numpy())
            lengths.append(np.diff(words.row))
            codes.append(word_codes(words, frequent).astype("<u2"))
            size += len(words.raw)
            if size >= BLOCK_BYTES:
                yield block()
                ids, lengths, codes, size = [], [], [], 0
        if ids:
            yield block()

    return docs.select("id", "text").mapInArrow(code, BLOCKS)


def shard_of(found: np.ndarray, shards: int) -> np.ndarray:
    return ((found >> CODE_BITS) & (CODES - 1)) % shards


def in_shards(found: np.ndarray, shards: int) -> np.ndarray:
    """A number for each part and shard, part by part; small integers are sorted fast and in little memory."""
    return (shard_of(found, shards) + (found >> PART_AT) * shards).astype(np.int16)


def block_grams(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trigrams of a block, with their document's part above them; the documents' lengths; which are trusted.

    They come a few documents at a time: all of a block's at once would take many times its size.
    """
    lengths = np.frombuffer(row["lengths"], "<i4").astype(np.int64)
    marks = np.zeros(len(lengths), np.int64)
    given = np.frombuffer(row["marks"] or b"", np.uint8)
    marks[: len(given)] = given
    codes, ends = unpacked(row["codes"], row["n_codes"], "<u2"), np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        first = ends[at] - lengths[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + SLICE_WORDS, "right")))
        own, own_marks = lengths[at:upto], marks[at:upto]
        found = grams(codes[first : ends[upto - 1]], own)
        yield found | np.repeat(np.maximum(own_marks - 1, 0) << PART_AT, own), own, own_marks > 0
        at = upto


def distinct_sorted(numbers: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which hashes integers first and takes several times the time and memory."""
    ordered = np.sort(numbers)
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    return ordered[fresh]


def distinct_grams(row: dict) -> np.ndarray:
    """Sorted distinct trigrams of a block, with their document's part above them."""
    return distinct_sorted(np.concatenate([np.empty(0, np.int64), *(distinct_sorted(found) for found, _, _ in block_grams(row))]))


def shard_rows(shards: int, block: int | None, found: np.ndarray, counts: np.ndarray | None = None) -> pa.RecordBatch:
    """Sorted distinct trigrams of a block, a row per part and shard; with ``counts``, a row per shard."""
    group = in_shards(found, shards) if counts is None else shard_of(found, shards)
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(shards * (PARTS + 1) + 1))
    used = np.flatnonzero(np.diff(bounds)).tolist()
    rows = [order[bounds[k] : bounds[k + 1]] for k in used]
    columns = [
        [k % shards for k in used],
        [block] * len(used),
        [k // shards if counts is None else None for k in used],
        [len(r) for r in rows],
        [packed_sorted(found[r]) for r in rows],
        [packed(counts[r]) if counts is not None else None for r in rows],
    ]
    kinds = pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[c.split()[0] for c in SHARDS.split(", ")])


def trusted_marks(blocks: DataFrame, training: DataFrame) -> DataFrame:
    """(block, marks): a byte for each document up to the last trusted one, 0 or one more than its part.

    Being so small, the marks can be broadcast to the blocks, which then need no shuffle.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for places, parts in zip(batch.column("places"), batch.column("parts")):
                at = places.values.to_numpy()
                marks.append(np.zeros(at.max() + 1, np.uint8))
                marks[-1][at] = parts.values.to_numpy() + 1
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array([m.tobytes() for m in marks], pa.binary())], names=["block", "marks"])

    places = blocks.select("block", F.posexplode("ids").alias("place", "id")).join(training, "id")
    by_block = places.groupBy("block").agg(F.collect_list("place").alias("places"), F.collect_list("part").alias("parts"))
    return by_block.mapInArrow(mark, "block long, marks binary")


def summed(found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct trigrams and the sums of their counts."""
    distinct, which = np.unique(found, return_inverse=True)
    return distinct, np.bincount(which, counts, len(distinct)).astype(np.int64)


def without_part(found: np.ndarray, counts: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray]:
    """A shard's trigrams and counts over all parts but one; over all parts if it is 0."""
    left = (found >> PART_AT != part) | (part == 0)
    return summed(found[left] & ((1 << PART_AT) - 1), counts[left])


def trusted_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """Trigrams of each part and their counts in the trusted documents of ``blocks``, a row per shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = [np.unique(found[np.repeat(trusted, lengths)], return_counts=True) for found, lengths, trusted in block_grams(row)]
                if own:
                    yield shard_rows(shards, None, *summed(*map(np.concatenate, zip(*own))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, size = None, [], 0
        total = lambda: summed(*(np.concatenate(columns) for columns in zip(*held)))
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard and held:
                    yield shard_rows(shards, None, *total())
                    held, size = [], 0
                shard = row["shard"]
                held.append((unpacked_sorted(row["grams"], row["n"]), unpacked(row["counts"], row["n"], "<i8")))
                size += row["n"]
                if size > 1 << 22:  # keeps a shard's memory to its distinct trigrams
                    held, size = [total()], 0
        if held:
            yield shard_rows(shards, None, *total())

    coded = blocks.where("marks IS NOT NULL").select("lengths", "codes", "n_codes", "marks")
    return coded.mapInArrow(count, SHARDS).repartition("shard").sortWithinPartitions("shard").mapInArrow(add, SHARDS)


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more, from how many have a count of 1 to 4."""
    n1, n2, n3, n4 = counts.tolist()
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    raw = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.append(0, np.clip(raw, 0.1, np.arange(1, 4) - 0.05))


class Smoothing(NamedTuple):
    """What all shards share: discounts of trigrams and of bigrams, and the chance of each word in any context."""

    third: np.ndarray
    second: np.ndarray
    single: np.ndarray


def bigrams(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last two words of sorted distinct trigrams, and in how many contexts they occur."""
    return np.unique(found & ((1 << 2 * CODE_BITS) - 1), return_counts=True)


def smoothing(counted: DataFrame) -> Smoothing:
    """Sums over all shards; each gives a vector of the codes' number."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(8 + CODES, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                found, counts = without_part(unpacked_sorted(row["grams"], row["n"]), unpacked(row["counts"], row["n"], "<i8"), 0)
                pairs, contexts = bigrams(found)
                for at, n in ((0, counts), (4, contexts)):
                    total[at : at + 4] += np.bincount(np.minimum(n, 5), minlength=6)[1:5]
                total[8:] += np.bincount(pairs & (CODES - 1), minlength=CODES)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["place", "n"])

    summed = counted.select("n", "grams", "counts").mapInArrow(measure, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    total = np.zeros(8 + CODES, np.int64)
    for row in summed.collect():  # at most 8 + CODES rows
        total[row["place"]] = row["n"]
    followed = total[8:]
    cut = discounts(np.bincount(np.minimum(followed, 5), minlength=6)[1:5])[np.minimum(followed, 3)]
    single = (followed - cut + cut.sum() / CODES) / followed.sum() if followed.any() else np.full(CODES, 1 / CODES)
    return Smoothing(discounts(total[:4]), discounts(total[4:8]), single)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, 0 where there is none; ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Layer:
    """Counts of sorted distinct word sequences, and their sums by context: all words but the last."""

    def __init__(self, found: np.ndarray, counts: np.ndarray, cuts: np.ndarray):
        self.found, self.counts, self.cuts = found, counts, cuts
        context = found >> CODE_BITS
        first = np.flatnonzero(np.diff(context, prepend=-1))
        self.contexts = context[first]
        self.totals, self.left = (np.add.reduceat(x, first) if len(first) else x for x in (counts, self.cut(counts)))

    def cut(self, counts: np.ndarray) -> np.ndarray:
        return self.cuts[np.minimum(counts, 3).astype(np.int64)]

    def chances(self, wanted: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Discounted shares in the wanted contexts, plus the contexts' left-over weight times the ``lower`` chance."""
        n = looked_up(self.found, self.counts, wanted)
        total, left = (looked_up(self.contexts, x, wanted >> CODE_BITS) for x in (self.totals, self.left))
        return np.where(total > 0, (n - self.cut(n) + left * lower) / np.maximum(total, 1), lower)


def layers(found: np.ndarray, counts: np.ndarray, smooth: Smoothing) -> tuple[Layer, Layer]:
    """A shard's trigrams and bigrams."""
    return Layer(found, counts, smooth.third), Layer(*bigrams(found), smooth.second)


def layered_chances(model: tuple[Layer, Layer], wanted: np.ndarray, smooth: Smoothing) -> np.ndarray:
    third, second = model
    return third.chances(wanted, second.chances(wanted & ((1 << 2 * CODE_BITS) - 1), smooth.single[wanted & (CODES - 1)]))


def chances(found: np.ndarray, counts: np.ndarray, wanted: np.ndarray, smooth: Smoothing) -> np.ndarray:
    """The chance of each wanted trigram's last word after the first two, from a shard's trigrams and counts."""
    return layered_chances(layers(found, counts, smooth), wanted, smooth)


def costs(blocks: DataFrame, counted: DataFrame, smooth: Smoothing, shards: int, copies: int) -> DataFrame:
    """(block, part, shard, n, costs): bits for each trigram of a block, in the order of ``shard_rows``."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield shard_rows(shards, row["block"], distinct_grams(row))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        shard, part, counted, model = None, None, nothing, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, part, counted = row["shard"], None, nothing
                found = unpacked_sorted(row["grams"], row["n"])
                if row["block"] is None:
                    counted = found, unpacked(row["counts"], row["n"], "<i8")
                    continue
                if row["part"] != part:
                    part = row["part"]
                    model = layers(*without_part(*counted, part), smooth)
                bits = -np.log2(layered_chances(model, found & ((1 << PART_AT) - 1), smooth))
                out.append((row["block"], part, shard, row["n"], packed(bits.astype("<f2"))))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["block", "part", "shard", "n", "costs"])

    asked = blocks.select("block", "lengths", "codes", "n_codes", "marks").mapInArrow(ask, SHARDS).withColumn("copy", F.pmod("block", F.lit(copies)).cast("int"))
    models = counted.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    # A shard's model comes first, then what is asked of it, part by part.
    together = models.union(asked).repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("part").asc_nulls_first())
    return together.drop("copy").mapInArrow(answer, "block long, part int, shard int, n long, costs binary")


def scored(blocks: DataFrame, answers: DataFrame, shards: int) -> DataFrame:
    """(id, n_words, bits) of every document in ``blocks``."""

    def score(block: pa.Table, costs: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        distinct = distinct_grams(row)
        cost = np.empty(len(distinct))
        order = np.argsort(in_shards(distinct, shards), kind="stable")
        in_order = costs.sort_by([("part", "ascending"), ("shard", "ascending")]).to_pylist()
        cost[order] = np.concatenate([unpacked(c["costs"], c["n"], "<f2") for c in in_order] or [np.empty(0)])
        n_words, bits = [np.empty(0, np.int64)], [np.empty(0)]
        for found, lengths, _ in block_grams(row):
            own, which = np.unique(found, return_inverse=True)
            total = np.concatenate(([0.0], np.cumsum(cost[np.searchsorted(distinct, own)][which])))
            ends = np.cumsum(lengths)
            n_words.append(lengths)
            bits.append(total[ends] - total[ends - lengths])
        return pa.table({"id": np.array(row["ids"], np.int64), "n_words": np.concatenate(n_words), "bits": np.concatenate(bits)})

    pairs = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return pairs.applyInArrow(score, "id long, n_words long, bits double")


def tolerated(threshold: Column, n_words: Column) -> Column:
    return threshold * TOLERANCE * (1 + SHORT_TEXT_WORDS / F.sqrt(n_words.cast("double")))


def document_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(id, n_words, bits) of every row of ``docs`` (id, text) under a model of the ``training`` ids.

    If ``training`` has a column ``part`` (1 to PARTS), its documents are
    scored by the trigrams of the other parts, and all others by those of all.
    """
    docs = docs.where("id IS NOT NULL")
    part = F.col("part") if "part" in training.columns else F.lit(0)
    blocks = stored(coded_blocks(docs, frequent_words(docs)))
    n_blocks = blocks.count()
    shards, copies = min(CODES, max(LEAST_SHARDS, n_blocks)), 1 + n_blocks // BLOCKS_PER_COPY
    marked = blocks.join(stored(trusted_marks(blocks, training.select("id", part.alias("part")))), "block", "left")
    counted = stored(trusted_counts(marked, shards))
    answers = stored(costs(marked, counted, smoothing(counted), shards, copies))
    return scored(marked, answers, shards)


@keeps_only_result
def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity and verdict for every id of ``docs`` (id long, text and lang string).

    ``labels`` (id, quality) marks trusted documents with quality 1.  All of
    them train the model and set the thresholds; each is judged by a model of
    those in other parts, the rest by a model of all.  Returns id, n_words,
    perplexity (per word), threshold and kept.  A text that is null or has no
    words has null perplexity and is not kept.  Rows that repeat an id are
    judged together.  With no trusted text at all, nothing can be judged and
    every text is kept.
    """
    docs = docs.select("id", "text", "lang")
    part = (1 + F.pmod(F.xxhash64("id"), F.lit(PARTS))).cast("int")
    trusted = stored(labels.where("quality = 1 AND id IS NOT NULL").select("id", part.alias("part")).distinct())
    by_row = document_scores(docs, trusted)
    languages = docs.groupBy("id").agg(F.min("lang").alias("lang"))
    scores = by_row.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("bits").alias("bits")).join(languages, "id")
    perplexity = F.when(F.col("n_words") > 0, F.pow(F.lit(2.0), F.col("bits") / F.col("n_words")))
    scores = stored(scores.select("id", "lang", "n_words", perplexity.alias("perplexity")))
    held_out = scores.where("n_words > 0").join(trusted, "id", "left_semi")
    quantile = F.percentile_approx("perplexity", ACCEPTED_QUANTILE, 10_000)
    overall = held_out.agg(quantile.alias("overall")).first()["overall"]
    by_language = held_out.groupBy(F.col("lang").alias("_lang")).agg(quantile.alias("own"), F.count("*").alias("_n")).where(F.col("_n") >= LEAST_CALIBRATION)
    limit = F.coalesce("own", F.lit(overall if overall is not None else float("inf")).cast("double"))
    with_limit = scores.join(stored(by_language), F.col("lang").eqNullSafe(F.col("_lang")), "left")
    judged = with_limit.withColumn("threshold", tolerated(limit, F.greatest("n_words", F.lit(1))))
    kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    return judged.select("id", "n_words", "perplexity", "threshold", kept.alias("kept"))


def corpus_labels(spark: SparkSession, base: str) -> DataFrame:
    return read_corpus_table(spark, base, "labels").select(F.col("doc_id").alias("id"), "quality")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its perplexity, its language's threshold and the verdict."""
    docs = read_corpus_table(spark, base, "documents").withColumnRenamed("doc_id", "id")
    return judged_documents(docs, corpus_labels(spark, base)).withColumnRenamed("id", "doc_id")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take out the documents that fail; the others keep all columns, and rows without a doc_id are not judged."""
    judged = judged_documents(docs.select(F.col("doc_id").alias("id"), "text", "lang"), corpus_labels(spark, base))
    return docs.join(judged.where("NOT kept").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)
