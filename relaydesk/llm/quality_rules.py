"""Quality rules by distribution divergence, with DataFrame functions only.

A document's mix of character classes and of common words is compared with the
mix of its language by Jensen-Shannon distance.  The references are counted
over all documents of the language that pass the base rules.  A short text
differs from the mix of words by chance alone, the more so the more words are
common; what chance adds on average is taken off.  Too short documents, and
those that repeat themselves, fail the base rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.mixing import WORD
from relaydesk.llm.tables import read_corpus_table, stored

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A common word makes up at least this share of its language's words.
COMMON_WORD_SHARE = 0.003
MOST_CLASS_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.36
# Words a document needs for its common words to be judged: fewer vary too much by chance.
LEAST_WORDS_FOR_COMMON = 100
CLASSES = {"upper": "[A-Z]", "digit": "[0-9]", "mark": r"[.,;:!?'\"()\-]", "symbol": r"[#*$%&|<>=+@^_~\\/{}\[\]]"}
SYMBOL = "[#*$%&|<>]"


def repeated_words(words: str) -> Column:
    """Words of array column ``words`` that lie in a three-word window found twice or more in it."""
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    places = F.sequence(F.lit(0), F.size(words) - 3)
    return F.when(F.size(words) >= 4, F.transform(places, lambda i: F.struct(window(i).alias("window"), i.alias("place"))))


def word_counts(words: str) -> Column:
    """(word, n) for each distinct word of the sorted array column ``words``."""
    before = lambda i: F.coalesce(F.get(words, i - 1) == F.get(words, i), F.lit(False))
    starts = F.filter(F.transform(words, lambda word, i: F.when(~before(i), i)), lambda i: i.isNotNull())
    # The outer transform holds the starts, so that they are found once and not for every word.
    counts = lambda at: F.transform(at, lambda i, k: F.struct(F.get(words, i).alias("word"), (F.coalesce(F.get(at, k + 1), F.size(words)) - i).alias("n")))
    return F.transform(F.array(starts), counts)[0]


def measured(docs: DataFrame) -> DataFrame:
    """Base measures and class counts of every document (doc_id, text, lang)."""
    text = F.coalesce("text", F.lit(""))
    counts = [F.regexp_count(text, F.lit(pattern)).cast("long").alias(f"n_{name}") for name, pattern in CLASSES.items()]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = docs.select(
        "doc_id",
        "lang",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.length(text).alias("n_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        *counts,
    )
    sorted_windows = split.withColumn("windows", F.sort_array(repeated_words("words")))
    same = lambda i, j: F.coalesce(F.get("windows", i)["window"] == F.get("windows", j)["window"], F.lit(False))
    twice = F.filter("windows", lambda w, i: same(i, i - 1) | same(i, i + 1))
    found = sorted_windows.withColumn("repeats", F.sort_array(F.transform(twice, lambda w: w["place"])))
    covered = F.transform("repeats", lambda place, i: F.least(F.lit(3), F.coalesce(F.get("repeats", i + 1) - place, F.lit(3))))
    return found.select(
        "doc_id",
        "lang",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, word: n + F.length(word)).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda n, x: n + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_chars",
        *[f"n_{name}" for name in CLASSES],
    )


def part_distance(p: Column, q: Column) -> Column:
    """What one class adds to the Jensen-Shannon divergence of p and q, in bits."""
    middle = (p + q) / 2
    half = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0) / 2
    return half(p) + half(q)


def judged_by_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text, lang).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance and kept.  Null
    texts count as empty and fail the base rules; documents without a language
    are compared with each other.  Distances are null where there is nothing
    to compare, which never counts against a document.  Rows are keyed by
    doc_id, which is unique.
    """
    base = measured(docs.select("doc_id", "text", "lang"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    base = base.withColumn("base_failed", failed).withColumn("words", F.sort_array(F.transform("words", F.lower)))
    base = stored(base.withColumn("counts", F.when(~F.col("base_failed"), word_counts("words"))).drop("words"))

    names = [*CLASSES, "other"]
    plain = F.col("n_chars") - sum((F.col(f"n_{name}") for name in CLASSES), F.lit(0))
    with_other = base.withColumn("n_other", plain)
    totals = with_other.where(~F.col("base_failed")).groupBy(F.col("lang").alias("_lang"))
    sums = [F.sum(f"n_{name}").alias(f"all_{name}") for name in names]
    references = stored(totals.agg(*sums, F.sum("n_chars").alias("all_chars"), F.sum("n_words").alias("all_words")))

    counted = base.select("lang", F.explode("counts").alias("count")).select("lang", "count.*")
    by_word = counted.groupBy(F.col("lang").alias("_word_lang"), "word").agg(F.sum("n").alias("all_n"))
    shares = by_word.join(references, F.col("_word_lang").eqNullSafe(F.col("_lang"))).withColumn("q", F.col("all_n") / F.col("all_words"))
    common = shares.where(F.col("q") >= COMMON_WORD_SHARE).groupBy(F.col("_word_lang").alias("_common_lang"))  # at most 1 / share words a language
    common = stored(common.agg(F.map_from_entries(F.collect_list(F.struct("word", "q"))).alias("common"), F.sum("q").alias("q_common")))

    joined = with_other.join(references, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    joined = joined.join(common, F.col("lang").eqNullSafe(F.col("_common_lang")), "left")
    met = F.transform("counts", lambda c: F.struct((c["n"] / F.col("n_words")).alias("p"), F.col("common")[c["word"]].alias("q")))
    joined = joined.withColumn("met", F.filter(met, lambda m: m["q"].isNotNull()))
    # A common word that the document lacks adds half its share; that is summed over all and taken back for those found.
    found = F.aggregate("met", F.lit(0.0), lambda total, m: total + part_distance(m["p"], m["q"]) - m["q"] / 2)
    p_common = F.aggregate("met", F.lit(0.0), lambda total, m: total + m["p"])
    joined = joined.withColumn("found", F.coalesce(found, F.lit(0.0))).withColumn("p_common", F.coalesce(p_common, F.lit(0.0)))
    class_parts = [part_distance(F.col(f"n_{name}") / F.col("n_chars"), F.col(f"all_{name}") / F.col("all_chars")) for name in names]
    class_distance = F.when(F.col("n_chars") > 0, F.sqrt(F.greatest(sum(class_parts, F.lit(0.0)), F.lit(0.0))))
    rest = part_distance(F.greatest(1 - F.col("p_common"), F.lit(0.0)), F.greatest(1 - F.col("q_common"), F.lit(0.0)))
    word_parts = F.col("found") + F.col("q_common") / 2 + rest
    by_chance = F.size("common") / (8 * math.log(2) * F.col("n_words"))
    word_distance = F.when(F.col("n_words") >= LEAST_WORDS_FOR_COMMON, F.sqrt(F.greatest(word_parts - by_chance, F.lit(0.0))))
    far = (F.coalesce("class_distance", F.lit(0.0)) > MOST_CLASS_DISTANCE) | (F.coalesce("word_distance", F.lit(0.0)) > MOST_WORD_DISTANCE)
    measured_all = joined.withColumn("class_distance", class_distance).withColumn("word_distance", F.when(~F.col("base_failed"), word_distance))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance"]
    return measured_all.select(*columns, (~F.col("base_failed") & ~far).alias("kept"))


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its measures and the verdict of the rules."""
    return judged_by_rules(read_corpus_table(spark, base, "documents"))
