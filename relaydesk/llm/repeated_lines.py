"""Repeated lines across documents, small edits included, with DataFrame functions only.

Two lines within ``edits`` edits share at least one of ``edits + 1`` segments
unchanged, since fewer edits than segments cannot touch them all.  Every
distinct line is indexed by its segments, keyed by segment number and line
length.  It probes the index of each length it could match with the substrings
that can line up with a segment.  Lines that meet in a key make a pair only if they
hold about equally many of some frequent characters: copies of one long line
share segments also where they have too many edits.  Pairs are verified with
Spark's banded edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.near_duplicates import CORPUS_COPIES
from relaydesk.llm.tables import keeps_only_result, read_corpus_table, stored

EDITS = 2
# Shorter lines count as repeated only when equal: two edits could make them another line.
LEAST_CHARS_FOR_EDITS = 24
# A document with a larger share of text from one earlier document may be a copy of it as a whole.
LARGEST_REPEATED_SHARE = 0.5
# Characters whose counts are compared before two lines make a pair; each takes a byte of a long.
COUNTED = " etaonis"


def segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """0-based start and size of a segment of a line of that length."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    return start, F.floor(length * (number + 1) / (edits + 1)).cast("int") - start


def index_keys(edits: int = EDITS) -> Column:
    """Keys under which a row (line, chars) is found: one per segment."""
    keys = []
    for i in range(edits + 1):
        start, size = segment(F.col("chars"), i, edits)
        keys.append(F.xxhash64(F.lit(i), F.col("chars"), F.substring("line", start + 1, size)))
    return F.array(*keys)


def probed_segments(edits: int) -> list[tuple[int, tuple[int, int]]]:
    """What each probe key looks for: a segment's number, how much shorter its line is, and how far the text has moved.

    Segment i has at most i edits before it and ``edits - i`` after it, if it
    is the one to find; that bounds how far its text can have moved.
    """
    return [
        (i, (less, moved))
        for less in range(edits + 1)
        for i in range(edits + 1)
        for moved in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1)
    ]


def probe_keys(edits: int = EDITS) -> Column:
    """Keys that a row (line, chars) looks up to find lines of its length or up to ``edits`` shorter."""
    keys = []
    for i, (less, moved) in probed_segments(edits):
        start, size = segment(F.col("chars") - less, i, edits)
        keys.append(F.xxhash64(F.lit(i), F.col("chars") - less, F.substring("line", start + 1 + moved, size)))
    return F.array(*keys)


def character_counts(line: Column) -> Column:
    """How often the ``COUNTED`` characters occur in a line, modulo 256, a byte each."""
    counts = F.lit(0).cast("long")
    for i, character in enumerate(COUNTED):
        n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(character), F.lit("")))
        counts = counts.bitwiseOR(F.shiftleft(n.cast("long").bitwiseAND(255), 8 * i))
    return counts


def may_be_similar(counts_a: Column, counts_b: Column, edits: int = EDITS) -> Column:
    """False only for lines more than ``edits`` apart: an edit changes two counts by one at most."""
    apart = F.lit(0)
    for i in range(len(COUNTED)):
        n_a, n_b = (F.shiftrightunsigned(counts, 8 * i).bitwiseAND(255) for counts in (counts_a, counts_b))
        apart = apart + F.least(F.abs(n_a - n_b), 256 - F.abs(n_a - n_b))
    return apart <= 2 * edits


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_number, line_id, line, chars) of every line that holds more than white space."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_number", "line"))
    filled = lines.where(F.trim("line", F.lit(" \t\r")) != "")
    return filled.select("doc_id", "line_number", F.xxhash64("line").alias("line_id"), "line", F.length("line").alias("chars"))


@keeps_only_result
def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """(line_id, other_id), both ways, for different lines within ``edits`` edits."""
    long_enough = lines.where(F.col("chars") >= LEAST_CHARS_FOR_EDITS)
    keyed = long_enough.select("line_id", character_counts(F.col("line")).alias("counts"), index_keys(edits).alias("index"), probe_keys(edits).alias("probes"))
    keyed = stored(keyed.groupBy("line_id").agg(*[F.first(c).alias(c) for c in ("counts", "index", "probes")]))
    segments = [number for number, _ in probed_segments(edits)]
    met = None
    for number in range(edits + 1):  # one after the other, so that the keys of one segment only lie on disk at a time
        index = keyed.select(F.col("line_id").alias("a"), F.col("counts").alias("counts_a"), F.col("index")[number].alias("key"))
        own = F.array(*[F.col("probes")[at] for at, probed in enumerate(segments) if probed == number])
        probes = keyed.select(F.col("line_id").alias("b"), F.col("counts").alias("counts_b"), F.explode(own).alias("key"))
        found = index.join(probes, "key").where((F.col("a") != F.col("b")) & may_be_similar(F.col("counts_a"), F.col("counts_b"), edits))
        found = stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        met = found if met is None else met.union(found)
    pairs = stored(met.distinct())
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct())
    texts = stored(long_enough.select("line_id", "line").join(wanted, "line_id", "left_semi").dropDuplicates(["line_id"]))
    text_a = texts.select(F.col("line_id").alias("a"), F.col("line").alias("line_a"))
    text_b = texts.select(F.col("line_id").alias("b"), F.col("line").alias("line_b"))
    close = pairs.join(text_a, "a").join(text_b, "b").where(F.levenshtein("line_a", "line_b", edits) >= 0).select("a", "b")
    return close.union(close.select("b", "a")).toDF("line_id", "other_id")


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) that repeat an earlier line.

    Lines are ordered by doc_id and line number.  Returns doc_id, line_number
    (from 0), chars, and first_doc_id and first_line_number: the earliest line
    that is equal or, for lines of 24 characters and more, within ``edits``
    edits.  Lines of white space only, and null texts, have no repeats.  Rows
    that repeat both doc_id and text count as one document.
    """
    docs = docs.select("doc_id", "text")
    lines = document_lines(docs)
    places = stored(lines.select("doc_id", "line_number", "line_id", "chars"))
    first = stored(places.groupBy("line_id").agg(F.min(F.struct("doc_id", "line_number")).alias("first")))
    similar = similar_lines(lines, edits)
    others = first.select(F.col("line_id").alias("other_id"), F.col("first").alias("other_first"))
    earliest_other = similar.join(others, "other_id").groupBy("line_id").agg(F.min("other_first").alias("other_first"))
    origin = stored(
        first.join(earliest_other, "line_id", "left").select("line_id", F.least("first", F.coalesce("other_first", "first")).alias("origin"))
    )
    found = places.join(origin, "line_id").where(F.struct("doc_id", "line_number") > F.col("origin"))
    return found.select(
        "doc_id",
        "line_number",
        "chars",
        F.col("origin.doc_id").alias("first_doc_id"),
        F.col("origin.line_number").alias("first_line_number"),
    )


def repeated_document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line of the corpus that repeats an earlier one."""
    return repeated_lines(read_corpus_table(spark, base, "documents"))


def without_lines(text: Column, numbers: Column) -> Column:
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains(numbers, number)), "\n")


def shingles(text: Column) -> Column:
    """Distinct hashes of every five consecutive words, A-Z folded; of all words if there are fewer."""
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(folded, "[ \\x09-\\x0D]+"), lambda word: word != "")
    # The outer transform holds the words, so that they are split once and not for every shingle.
    sets = F.transform(F.array(words), lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 4, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, 5))))
    return F.array_distinct(sets[0])


@keeps_only_result
def lines_to_drop(docs: DataFrame) -> DataFrame:
    """(doc_id, numbers): the repeated lines to take out of each document.

    These are all of them, except in a near copy of one earlier document.  A
    copy loses only what its original loses too, so that the two stay alike.
    """
    repeats = stored(repeated_lines(docs))
    every = repeats.groupBy("doc_id").agg(F.collect_set("line_number").alias("numbers"))
    by_source = repeats.where("first_doc_id < doc_id").groupBy("doc_id", "first_doc_id").agg(F.sum("chars").alias("chars"))
    source = by_source.groupBy("doc_id").agg(F.max(F.struct("chars", "first_doc_id")).alias("most"))
    source = stored(source.select("doc_id", F.col("most.first_doc_id").alias("source"), "most.chars"))
    # Of the lines that come from one line of the original, a copy keeps the first.
    from_source = repeats.join(source.select("doc_id", F.col("source").alias("first_doc_id")), ["doc_id", "first_doc_id"])
    kept = from_source.groupBy("doc_id", "first_line_number").agg(F.min("line_number").alias("line_number"))
    kept = kept.groupBy("doc_id").agg(F.collect_set("line_number").alias("kept"))
    other = every.join(kept, "doc_id").select("doc_id", F.array_except("numbers", "kept").alias("others"))
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    copies = texts.join(source, "doc_id").join(other, "doc_id")
    # Lines that the original lost count for neither.
    copies = copies.withColumn("text", without_lines(F.col("text"), F.col("others"))).where(F.col("chars") > LARGEST_REPEATED_SHARE * F.length("text"))
    copies = stored(copies.select("doc_id", "source", "text", "others"))
    originals = texts.join(copies.select(F.col("source").alias("doc_id")).distinct(), "doc_id").join(every, "doc_id", "left")
    original_text = F.when(F.col("numbers").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("numbers")))
    originals = stored(originals.select(F.col("doc_id").alias("source"), shingles(original_text).alias("theirs")))
    compared = copies.select("doc_id", "source", "others", shingles(F.col("text")).alias("own")).join(originals, "source")
    both = F.size(F.array_intersect("own", "theirs"))
    alike = both >= CORPUS_COPIES.threshold * (F.size("own") + F.size("theirs") - both)
    near = stored(compared.where(alike).groupBy("doc_id").agg(F.first("others").alias("others")))
    return every.join(near, "doc_id", "left").select("doc_id", F.coalesce("others", "numbers").alias("numbers"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take repeated lines out of ``docs``; every document stays, with all its columns.

    A near copy of one earlier document keeps the lines that it has from it:
    document deduplication removes such a copy without leaving fragments.  A
    document's n_chars follows its new text.
    """
    drops = lines_to_drop(docs).select(F.col("doc_id").alias("_repeats_of"), F.col("numbers").alias("_numbers")).where(F.size("numbers") > 0)
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(drops, F.col("doc.doc_id") == F.col("_repeats_of"), "left")
    partly = F.col("_numbers").isNotNull()
    new_text = F.when(partly, without_lines(F.col("doc.text"), F.col("_numbers"))).otherwise(F.col("doc.text"))
    changed = joined.select("doc", partly.alias("partly"), new_text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("partly"), n_chars).otherwise(F.col("doc.n_chars")).alias("n_chars")
    return changed.select(*[new.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])
