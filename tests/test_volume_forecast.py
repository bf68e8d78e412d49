import datetime as dt
import random

from pyspark.sql import functions as F

from relaydesk.plans.volume_forecast import gateway_volume_forecast

CUTOFF = dt.date(2025, 3, 22)


def history(spark, hours=28 * 24):
    """Made-up deliveries: a busy gateway with its own evening peak, a quiet one, and one that starts after the cutoff."""
    draw = random.Random(7)
    rows = []
    for n in range(hours):
        start = dt.datetime(2025, 3, 1) + dt.timedelta(hours=n)
        day = 8 <= start.hour < 18
        rows += [("busy", start)] * max(0, round(draw.gauss(60 if start.hour == 20 else 40 if day else 5, 3)))
        rows += [("quiet", start)] * (draw.random() < (0.3 if day else 0.02))
    rows += [("late", dt.datetime(2025, 3, 23, 5))] * 4 + [("quiet", None)]
    return spark.createDataFrame(rows, "gateway_id string, inserted_raw timestamp_ntz")


def test_beats_repeating_the_week_before(spark):
    df = history(spark)
    rows = gateway_volume_forecast(df, CUTOFF).collect()
    assert len(rows) == 2 * 168 and {r.gateway_id for r in rows} == {"busy", "quiet"}
    counted = {(r[0], r[1]): r[2] for r in df.groupBy("gateway_id", "inserted_raw").count().collect()}
    assert all(r.deliveries == counted.get((r.gateway_id, r.hour_start), 0) and r.forecast >= 0 for r in rows)
    for gateway in ("busy", "quiet"):
        own = [r for r in rows if r.gateway_id == gateway]
        error = sum((r.forecast - r.deliveries) ** 2 for r in own)
        repeated = sum((counted.get((gateway, r.hour_start - dt.timedelta(7)), 0) - r.deliveries) ** 2 for r in own)
        assert error < repeated
    evening = [r.forecast for r in rows if r.gateway_id == "busy" and r.hour_start.hour == 20]
    assert all(50 < f < 70 for f in evening)


def test_later_deliveries_change_no_forecast(spark):
    df = history(spark)
    cut = df.where(F.col("inserted_raw") < F.lit("2025-03-22").cast("timestamp_ntz"))

    def forecasts(d):
        return {(r.gateway_id, r.hour_start): round(r.forecast, 9) for r in gateway_volume_forecast(d, CUTOFF).collect()}

    assert forecasts(df) == forecasts(cut)


def test_without_history_there_is_no_forecast(spark):
    assert gateway_volume_forecast(history(spark, 0), CUTOFF).collect() == []
