"""Learned and rule-based views of delivery failures.

``failure_model`` trains a logistic regression (Spark ML) on the deliveries
before a cut-off day and scores every delivery from that day on.  Features
are the gateway, the tenant, the hour of day and the first four characters
of the destination number, one-hot encoded; unseen values fall into a
reserved slot.  The training set is written once to the work folder before
fitting, so the optimiser's passes read a compact table instead of re-parsing
the result documents, and a lost executor does not restart the parse.

``error_causes`` groups the free-text errors of failed deliveries into a
small set of causes across spellings and languages: texts are normalised
(case, accents, digits, spacing) with built-in functions and matched against
a short multilingual keyword list, all inside the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaydesk.functions.timeparts import ntz_literal
from relaydesk.operators.filters import failure_predicate
from relaydesk.operators.joins import bounded_broadcast
from relaydesk.session import ensure_checkpoint_dir

CATEGORICAL_FEATURES = ["gateway_id", "fqdn", "hour", "destination_prefix"]
# Category standing for a missing feature value.
MISSING = "(missing)"


def _labelled(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a known status, their label (1 = failed) and model features."""
    known = deliveries.where(F.col("successful").isNotNull())
    number = F.expr("substring(destination, 2)")  # the stored number, without the text prefix
    return known.select(
        "id",
        "destination",
        "inserted_raw",
        F.coalesce(F.col("gateway_id"), F.lit(MISSING)).alias("gateway_id"),
        F.coalesce(F.col("fqdn"), F.lit(MISSING)).alias("fqdn"),
        F.hour("inserted_raw").cast("string").alias("hour"),
        F.coalesce(F.nullif(F.substring(number, 1, 4), F.lit("")), F.lit(MISSING)).alias("destination_prefix"),
        failure_predicate(F.col("successful")).cast("double").alias("label"),
    )


def failure_pipeline(reg_param: float = 0.001, max_iter: int = 50) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def failure_model(deliveries: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Chance of failure for every delivery from ``cutoff`` on, learned from the deliveries before it.

    Returns ``id`` (the result's), ``destination`` and ``p`` in [0, 1].
    """
    ensure_checkpoint_dir(deliveries.sparkSession)
    rows = _labelled(deliveries)
    cut = ntz_literal(cutoff)
    train = rows.where(F.col("inserted_raw") < cut).checkpoint(eager=True)
    scored = rows.where(F.col("inserted_raw") >= cut)
    fitted = failure_pipeline().fit(train)
    return fitted.transform(scored).select(
        "id", "destination", vector_to_array(F.col("probability"))[1].alias("p")
    )


def gateway_rate_baseline(deliveries: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Each scored delivery's gateway failure rate before ``cutoff`` (overall rate if unseen), with its label."""
    rows = _labelled(deliveries)
    cut = ntz_literal(cutoff)
    train = rows.where(F.col("inserted_raw") < cut)
    per_gateway = train.groupBy("gateway_id").agg(F.avg("label").alias("rate"))
    overall = train.agg(F.avg("label")).first()[0]
    scored = rows.where(F.col("inserted_raw") >= cut)
    # One row per gateway: the rate table is as small as the gateway table.
    joined = scored.join(bounded_broadcast(per_gateway), "gateway_id", "left")
    return joined.select("id", "label", F.coalesce(F.col("rate"), F.lit(overall)).alias("p"))


# Causes of delivery errors and the words that name them, in the languages the
# gateways report in.  Matched in order after normalisation (lower case,
# accents removed, digits collapsed); the first match wins.
ERROR_CAUSES = [
    ("timeout", ["timeout", "timed out", "delai depasse", "zeituberschreitung", "tiempo de espera agotado"]),
    ("throttled", ["throttled", "rate limit", "too many requests", "limite de debit"]),
    ("invalid_destination", ["invalid destination", "invalid number", "numero invalide", "numero no valido"]),
    ("handset_absent", ["handset absent", "absent subscriber", "abonne absent", "telefono apagado"]),
    ("insufficient_credit", ["insufficient credit", "credit insuffisant", "saldo insuficiente"]),
    ("gateway_unreachable", ["gateway unreachable", "connection reset", "connection refused", "passerelle injoignable"]),
    ("upstream_error", ["upstream error", "bad gateway", "service unavailable", "erreur amont"]),
    ("rejected", ["rejected", "rejete", "abgelehnt", "rechazado"]),
    ("delivered_after_retry", ["delivered after retry", "livre apres nouvelle tentative"]),
]

# Accented letters and their plain forms, for matching across spellings.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"


def normalise_error(text: Column) -> Column:
    """Lower case, accents removed, digit runs as '#', whitespace collapsed, trimmed."""
    lowered = F.translate(F.lower(text), _ACCENTED, _PLAIN)
    return F.trim(F.regexp_replace(F.regexp_replace(lowered, r"[0-9]+", "#"), r"\s+", " "))


def error_cause(text: Column) -> Column:
    norm = normalise_error(text)
    cause = F.lit("other")
    for name, words in reversed(ERROR_CAUSES):
        hit = F.lit(False)
        for w in words:
            hit = hit | norm.contains(w)
        cause = F.when(hit, F.lit(name)).otherwise(cause)
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(cause)


def error_causes(deliveries: DataFrame) -> DataFrame:
    """Failed deliveries per error cause: failures, distinct spellings and one example text."""
    failed = deliveries.where(failure_predicate(F.col("successful")) & F.col("error").isNotNull())
    per_text = failed.groupBy("error").agg(F.count(F.lit(1)).alias("failures"))
    return per_text.groupBy(error_cause(F.col("error")).alias("cause")).agg(
        F.sum("failures").alias("failures"),
        F.count(F.lit(1)).alias("spellings"),
        F.min("error").alias("example"),
    )
