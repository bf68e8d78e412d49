"""Mixing sources to target weights, counted in words.

Each document gets a hash-random key.  Within a source the documents are in the
order of their keys, cut into key ranges.  The ranges' word counts are summed
up first, then the documents inside each range, which gives every document the
words before it without ordering a whole source in one task.  A source is taken
up to its exact budget, and again from the start if the budget exceeds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaydesk.llm.tables import keeps_only_result, read_corpus_table, stored
from relaydesk.operators.ordering import with_positions

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGE_BITS = 10
WEIGHT_CYCLE = (5, 2, 1)
SHARE_OF_CORPUS = 1.5
MOST_REPEATS = 2.0


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """``sources`` (source, ...) with the weights of ``cycle`` given in turn, by code point, null last."""
    placed = with_positions(sources, [F.col("source").asc_nulls_last()], "_place")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return placed.withColumn("weight", F.element_at(weights, (F.pmod(F.col("_place") - 1, F.lit(len(cycle))) + 1).cast("int"))).drop("_place")


def targets(sources: DataFrame, total: float, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source of ``sources`` (source, source_size, weight).

    ``total`` is shared by weight.  A source's target stops at ``most_repeats``
    times its size; what is over goes to the other sources by weight, again
    and again until no target is above its limit.
    """
    limit = F.col("source_size") * most_repeats
    full = F.lit(False)
    n_full = 0
    while True:
        state = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("weights"),
        ).first()
        rate = (total - (state["given"] or 0.0)) / state["weights"] if state["weights"] else 0.0
        full = full_at = F.col("weight") * rate >= limit
        now_full = sources.where(full_at).count()
        if now_full == n_full or not state["weights"]:
            return sources.withColumn("target", F.least(limit, F.col("weight") * rate) if state["weights"] else limit)
        n_full = now_full


@keeps_only_result
def mixed_documents(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE, share: float = SHARE_OF_CORPUS) -> DataFrame:
    """What the mix takes of each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (the source's)
    and taken: words taken, repeats counted.  The document at the end of the
    budget is taken in part, so a source's taken words equal its target but
    for the fraction of a word.  The choice depends on ids and sizes only, so
    reruns agree.  Null or empty texts have size 0 and are never taken; rows
    with a null source form a source of their own.  Rows that repeat doc_id and
    source count as one document.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    random_key = F.xxhash64("doc_id", F.lit("mix"))
    sized = stored(
        sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")).withColumn("key", random_key).withColumn("range", F.shiftright("key", 64 - KEY_RANGE_BITS))
    )
    ranges = stored(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    sources = stored(cyclic_weights(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), cycle))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = stored(targets(sources, total)).withColumnRenamed("source", "_source")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(ranges.select(F.col("source").alias("_source"), F.col("range").alias("_range"), F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset")))
    offsets = stored(offsets.join(sources.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s", "weight"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("offset") - F.col("_before")))
    taken = (rounds * F.col("size") + last).cast("long")
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def corpus_mix(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the words that the standard mix takes from it."""
    return mixed_documents(read_corpus_table(spark, base, "documents")).drop("source")


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, all columns as they are.

    Documents stay whole: the one at the end of a budget is in or out,
    whichever is nearer.
    """
    taken = mixed_documents(docs).where("size > 0")
    copies = taken.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    joined = whole.join(stored(copies.where("_copies > 0")), F.col("doc.doc_id").eqNullSafe(F.col("_id")) & F.col("doc.source").eqNullSafe(F.col("_source")))
    return joined.select("doc", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("doc.*")
