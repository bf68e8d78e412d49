"""Forecast of each gateway's hourly deliveries, from a seasonal model fitted on its history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaydesk.functions.timeparts import hour_bucket, ntz_literal

HOURS_AHEAD = 168
# How far gateways and weekdays usually depart from the hours of day that they share (coefficient of variation).
GATEWAY_SPREAD = 0.3
WEEKDAY_SPREAD = 0.1


def _moved(count: Column, expected: Column, spread: float) -> Column:
    """By what factor to correct ``expected`` after counting ``count`` deliveries.

    The mean of a gamma-Poisson model: few deliveries hardly move the factor
    from 1, many take it to ``count / expected``.
    """
    weight = F.lit(1 / spread**2)
    return (count + weight) / (expected + weight)


def gateway_volume_forecast(deliveries: DataFrame, cutoff: _dt.date, hours_ahead: int = HOURS_AHEAD) -> DataFrame:
    """Expected deliveries per gateway and hour from ``cutoff`` on, beside the actual count.

    ``deliveries`` are all-span deliveries; stored copies count each time.  The
    model learns only from those before ``cutoff``, and every gateway with one
    of them gets ``hours_ahead`` rows.

    The forecast is the gateway's mean hourly volume, times the share that the
    hour of day has over all gateways, times two corrections: for the gateway's
    own habits at that hour of day, and for the weekday at that hour.  Each
    correction is as strong as the deliveries behind it allow, so a gateway
    with few deliveries follows the shared curve and a busy one its own.
    Everything is learned from hourly counts, which partial sums make small
    before they are shuffled.
    """
    hour = hour_bucket("inserted_raw").alias("hour_start")
    end = ntz_literal(cutoff)
    last = ntz_literal(_dt.datetime.combine(cutoff, _dt.time()) + _dt.timedelta(hours=hours_ahead))
    hourly = deliveries.where(F.col("inserted_raw") < last).groupBy("gateway_id", hour).agg(F.count(F.lit(1)).alias("deliveries"))
    history = hourly.where(F.col("hour_start") < end)
    slot = [F.hour("hour_start").alias("hour"), F.weekday("hour_start").alias("weekday")]
    counted = history.groupBy("gateway_id", *slot).agg(F.sum("deliveries").alias("seen"))

    # How often each weekday and hour occurred, from the first day with deliveries on.
    first = F.date_trunc("day", F.min("hour_start")).cast("timestamp_ntz")
    past = history.agg(first.alias("first")).where("first IS NOT NULL")
    past = past.select(F.explode(F.sequence("first", end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    times = past.groupBy(*slot).agg(F.count(F.lit(1)).alias("times"))

    shared = times.join(counted.groupBy("hour", "weekday").agg(F.sum("seen").alias("seen")), ["hour", "weekday"], "left").fillna(0, ["seen"])
    by_hour = shared.groupBy("hour").agg(F.sum("seen").alias("hour_seen"), F.sum("times").alias("hour_times"))
    overall = shared.agg((F.sum("seen") / F.sum("times")).alias("overall"), F.sum("times").alias("all_times"))
    usual = F.col("hour_seen") / F.col("hour_times")
    curve = shared.join(by_hour, "hour").crossJoin(F.broadcast(overall)).select(
        "hour",
        "weekday",
        "hour_times",
        "all_times",
        (usual / F.col("overall")).alias("curve"),
        _moved(F.col("seen"), usual * F.col("times"), WEEKDAY_SPREAD).alias("weekday_factor"),
    )

    level = counted.groupBy("gateway_id").agg(F.sum("seen").alias("total"))
    own = counted.groupBy("gateway_id", "hour").agg(F.sum("seen").alias("own_seen"))
    ahead = deliveries.sparkSession.range(hours_ahead).select(
        (end + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start")
    )
    # One row per hour to come: at most ``hours_ahead`` rows, whatever the data.
    season = ahead.select("hour_start", *slot).join(curve, ["hour", "weekday"])
    expected = F.col("total") / F.col("all_times") * F.col("curve")
    own_factor = _moved(F.coalesce("own_seen", F.lit(0)), expected * F.col("hour_times"), GATEWAY_SPREAD)
    forecast = level.crossJoin(F.broadcast(season)).join(own, ["gateway_id", "hour"], "left").select(
        "gateway_id", "hour_start", (expected * own_factor * F.col("weekday_factor")).alias("forecast")
    )
    return forecast.join(hourly, ["gateway_id", "hour_start"], "left").fillna(0, ["deliveries"])
