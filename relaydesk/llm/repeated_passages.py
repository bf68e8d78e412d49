"""Passages that repeat across documents, as near copies of whole paragraphs and as equal runs of words.

Near copies come from MinHash banding of paragraphs, exact verification and
components.  Equal runs are found wherever they begin and end, inside longer
lines and across short ones.  Every window of ``LEAST_WORDS`` words names its
anchor, the lowest hash among the few-word sequences in it.  Equal windows name
equal anchors.  The neighbouring windows that name the same anchor form a span,
and spans are compared as a whole.  Single windows are compared only where an
anchor stands in different spans, at the ends of repeats, and once per span.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from relaydesk.llm.mixing import word_count
from relaydesk.llm.near_duplicates import Banding, near_duplicate_groups
from relaydesk.llm.tables import keeps_only_result, read_corpus_table, stored
from relaydesk.llm.words import sequence_hashes, slices, text_bytes, word_hashes, words_of

# Shorter paragraphs are headings and stock phrases, which documents share without being copies.
LEAST_WORDS = 25
SIMILARITY = 0.8
RECALL = 0.995
ANCHOR_WORDS = 8


def tuned_banding(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = 3) -> Banding:
    """The fewest bands of ``rows`` minima that find a pair at the threshold with chance ``recall``."""
    bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
    return Banding(threshold=similarity, bands=bands, rows=rows, batch=rows * max(1, bands // 3), miss=1e-4)


@keeps_only_result
def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, banding: Banding | None = None) -> DataFrame:
    """Paragraphs of ``docs`` (doc_id, text) that occur in more than one place.

    A paragraph is a line of at least ``least_words`` words.  Paragraphs whose
    five-word shingles have a similarity of 0.8 or more are linked, and linked
    ones form a group.  Returns one row per paragraph of a group: doc_id,
    line_number (from 0), n_words, first_doc_id and first_line_number (the
    group's first place), places (paragraphs in the group) and removed: false
    for the first place only.  Null and empty texts have no paragraphs.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_number", "text"))
    paragraphs = lines.withColumn("n_words", word_count(F.col("text"))).where(F.col("n_words") >= least_words)
    paragraphs = paragraphs.withColumn("id", F.xxhash64("doc_id", "line_number"))
    groups = stored(near_duplicate_groups(paragraphs.select("id", "text"), banding or tuned_banding()).select("id", "component_id"))
    sizes = groups.groupBy("component_id").agg(F.count("*").alias("places")).where("places > 1")
    members = groups.join(stored(sizes), "component_id")
    found = stored(paragraphs.select("id", "doc_id", "line_number", "n_words").join(stored(members), "id"))
    first = stored(found.groupBy("component_id").agg(F.min(F.struct("doc_id", "line_number")).alias("first")))
    return found.join(first, "component_id").select(
        "doc_id",
        "line_number",
        "n_words",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_number").alias("first_line_number"),
        "places",
        (F.struct("doc_id", "line_number") != F.col("first")).alias("removed"),
    )


PLACE = ("doc_id", "row_id", "word", "line_number")


def anchored_spans(hashed: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor hash of every span; ``row`` has the rows' bounds in ``hashed``."""
    at = np.arange(max(0, len(hashed) - ANCHOR_WORDS + 1))
    short = sequence_hashes(hashed, at, at + ANCHOR_WORDS)
    window = np.flatnonzero(np.arange(len(hashed)) + LEAST_WORDS <= np.repeat(row[1:], np.diff(row)))
    anchor = window.copy()
    for further in range(1, LEAST_WORDS - ANCHOR_WORDS + 1):
        lower = short[window + further] < short[anchor]
        anchor[lower] = window[lower] + further
    anchor, first, n = np.unique(anchor, return_index=True, return_counts=True)
    return window[first], n, short[anchor]


def spans(docs: DataFrame, single: bool = False) -> DataFrame:
    """Spans of ``docs`` (doc_id, row_id, text), or the single windows of those that start at one of a row's ``words``.

    Returns doc_id, row_id, word (the first, from the row's start), line_number,
    line_word (the same word from its line's start), n (windows), anchor and
    span (hashes), and for single windows their own hash.
    """
    schema = StructType([docs.schema["doc_id"]]).add("row_id", LongType())
    for name in ("word", "line_number", "line_word", "n"):
        schema = schema.add(name, IntegerType())
    for name in ("anchor", "span", "window")[: 3 if single else 2]:
        schema = schema.add(name, LongType())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = words_of(part.column("text"))
            hashed = word_hashes(words)
            start, n, anchor = anchored_spans(hashed, words.row)
            hashes = [anchor, sequence_hashes(hashed, start, start + n + LEAST_WORDS - 1)]
            if single:
                listed = part.column("words")
                wanted = np.isin(start, listed.flatten().to_numpy() + np.repeat(words.row[:-1], listed.value_lengths().to_numpy()))
                start, n, hashes = start[wanted], n[wanted], [h[wanted] for h in hashes]
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start, hashes = np.repeat(start, n) + within, [np.repeat(h, n) for h in hashes]
                hashes.append(sequence_hashes(hashed, start, start + LEAST_WORDS))
                n = np.ones(len(start), np.int64)
            row = np.searchsorted(words.row, start, "right") - 1
            _, offsets = text_bytes(part.column("text"))
            breaks = np.flatnonzero(words.raw == 10)
            line = np.searchsorted(breaks, words.start[start])
            line_start = np.maximum(offsets[row], np.concatenate(([0], breaks + 1))[line])
            numbers = [start - words.row[row], line - np.searchsorted(breaks, offsets[row]), start - np.searchsorted(words.start, line_start), n]
            columns = [part.column(c).take(pa.array(row)) for c in ("doc_id", "row_id")]
            columns += [pa.array(x.astype(np.int32)) for x in numbers] + [pa.array(h.view(np.int64)) for h in hashes]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "row_id", "text", *(["words"] if single else [])).mapInArrow(find, schema)


@keeps_only_result
def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of words in ``docs`` (doc_id, text) of which every 25 in sequence occur in more than one place.

    Case of A-Z and the kind of white space make no difference.  Overlapping
    and neighbouring repeats are joined into one run.  Returns doc_id,
    line_number and line_word (where the run starts, from 0), n_words,
    first_doc_id and first_line_number (first place of the run's opening
    words), places (of its most frequent part) and removed: false for text in
    its first place.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), "text")
    place = F.struct(*PLACE)
    found = stored(spans(docs))
    anchors = found.groupBy("anchor").agg(F.count("*").alias("_n"), (F.min("span") != F.max("span")).alias("differs"))
    found = stored(found.join(stored(anchors.where("_n > 1").drop("_n")), "anchor").drop("anchor"))
    kinds = found.groupBy("span", "differs").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("places"))
    kinds = stored(kinds.select("span", "differs", "first", (F.col("first") != F.col("last")).alias("copied"), "places"))

    # Where an anchor's spans differ, each kind of span stands for its copies by the windows of its first place.
    listed = kinds.where("differs").groupBy("first.row_id").agg(F.collect_list("first.word").alias("words"))
    single = spans(docs.join(stored(listed), "row_id"), single=True).drop("anchor").distinct()
    single = stored(single.join(kinds.select("span", "copied", "places", F.col("first.word").alias("opening")), "span"))
    windows = single.groupBy("window").agg(
        F.min(place).alias("first"), F.sum("places").alias("places"), (F.max("copied") | (F.count("*") > 1)).alias("repeats")
    )
    single = stored(single.drop("places").join(stored(windows.where("repeats")), "window"))
    openings = single.where("copied AND word = opening").select("span", F.col("first").alias("earliest"))

    whole = found.drop("differs").join(kinds, "span").withColumn("removed", place != F.col("first")).where("removed OR (copied AND NOT differs)")
    whole = whole.join(stored(openings), "span", "left").withColumn("first", F.coalesce("earliest", "first"))
    columns = [*PLACE, "line_word", "n", "first", "places", "removed"]
    repeated = stored(whole.select(columns).union(single.withColumn("removed", place != F.col("first")).select(columns)))

    in_order = Window.partitionBy("doc_id", "row_id").orderBy("word")
    goes_on = (F.lag(F.col("word") + F.col("n")).over(in_order) >= F.col("word")) & (F.lag("removed").over(in_order) == F.col("removed"))
    starts = repeated.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    runs = starts.withColumn("run", F.sum("starts").over(in_order)).groupBy("doc_id", "row_id", "run")
    opening = F.min(F.struct("word", "line_number", "line_word", "first", "removed")).alias("opening")
    joined = runs.agg(opening, F.max(F.col("word") + F.col("n")).alias("end"), F.max("places").alias("places"))
    return joined.select(
        "doc_id",
        "opening.line_number",
        "opening.line_word",
        (F.col("end") - F.col("opening.word") + LEAST_WORDS - 1).alias("n_words"),
        F.col("opening.first.doc_id").alias("first_doc_id"),
        F.col("opening.first.line_number").alias("first_line_number"),
        "places",
        "opening.removed",
    )


def all_repeated_passages(docs: DataFrame) -> DataFrame:
    """Near copies of paragraphs, and equal runs of words that they do not cover, in the columns of ``repeated_runs``."""
    paragraphs = repeated_passages(docs).withColumn("line_word", F.lit(0))
    runs = repeated_runs(docs)
    covering = paragraphs.select("doc_id", "line_number", F.col("n_words").alias("_words"), F.col("removed").alias("_removed"))
    inside = (runs["line_word"] + runs["n_words"] <= F.col("_words")) & (F.col("_removed") | ~runs["removed"])
    same_line = (runs["doc_id"] == covering["doc_id"]) & (runs["line_number"] == covering["line_number"])
    return paragraphs.select(*runs.columns).union(runs.join(covering, same_line & inside, "left_anti"))


def repeated_document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every passage of the corpus that repeats, with its first place."""
    return all_repeated_passages(read_corpus_table(spark, base, "documents"))
