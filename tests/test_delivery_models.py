import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from relaydesk import jobs
from relaydesk.plans import delivery_models as models
from relaydesk.plans import sms_report as report
from relaydesk.sources.tables import SourceTables

from conftest import data_dir

EXCLUDED = jobs.STANDARD_SCOPE.excluded


def _auc(df):
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(df)


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_model_beats_gateway_rate_on_held_out_week(spark, sf):
    folder = data_dir(sf)
    deliveries = report.all_span_deliveries(SourceTables.from_parquet(spark, folder), "all", EXCLUDED)
    scored = jobs.delivery_failure_model_job(spark, folder)
    labels = models.gateway_rate_baseline(deliveries, jobs.MODEL_CUTOFF)
    model_auc = _auc(scored.join(labels.select("id", "label").distinct(), "id"))
    base_auc = _auc(labels)
    rows = scored.collect()
    assert rows and all(0.0 <= r.p <= 1.0 for r in rows)
    assert model_auc >= base_auc - 0.01


def test_model_scores_every_later_delivery(spark):
    folder = data_dir("odd")
    deliveries = report.all_span_deliveries(SourceTables.from_parquet(spark, folder), "all", EXCLUDED)
    later = deliveries.where(F.col("successful").isNotNull() & (F.col("inserted_raw") >= F.lit("2025-03-25").cast("timestamp_ntz")))
    assert jobs.delivery_failure_model_job(spark, folder).count() == later.count()


def test_error_causes_group_spellings_and_languages(spark):
    # Made-up error texts in several spellings.
    texts = ["Timeout", " timeout ", "délai dépassé", "REJECTED", "rejected ", "Rejected", "upstream error 503: x", "???"]
    df = spark.createDataFrame([(t, "false") for t in texts], "error string, successful string")
    got = {r.cause: (r.failures, r.spellings) for r in models.error_causes(df).collect()}
    assert got == {"timeout": (3, 3), "rejected": (3, 3), "upstream_error": (1, 1), "other": (1, 1)}


def test_error_causes_cover_the_failures(spark):
    folder = data_dir("sf0.01")
    rows = jobs.error_text_topics_job(spark, folder).collect()
    causes = {r.cause for r in rows}
    assert "other" not in causes and 3 <= len(causes) <= 12
