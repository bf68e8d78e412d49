import datetime as dt
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relaydesk.functions.keys import uuid_key
from relaydesk.functions.timeparts import hour_bucket, round_second


def _spell(value: int, upper: bool, braces: bool, hyphens: bool) -> str:
    text = str(uuid.UUID(int=value))
    text = text.upper() if upper else text
    text = text if hyphens else text.replace("-", "")
    return "{" + text + "}" if braces else text


spellings = st.lists(
    st.tuples(st.integers(0, 2**128 - 1), st.booleans(), st.booleans(), st.booleans()), min_size=1, max_size=60
)


@settings(max_examples=5, deadline=None)
@given(spellings)
def test_uuid_key_normalises_every_spelling(spark, rows):
    df = spark.createDataFrame([(_spell(*r), str(uuid.UUID(int=r[0]))) for r in rows], "k string, want string")
    once = df.select(uuid_key(F.col("k")).alias("k"), "want")
    twice = once.select(uuid_key(F.col("k")).alias("k"), "want")
    assert all(r.k == r.want for r in once.collect())
    assert all(r.k == r.want for r in twice.collect())


times = st.lists(
    st.datetimes(min_value=dt.datetime(2025, 3, 1), max_value=dt.datetime(2025, 3, 31, 23, 59, 59, 999999)),
    min_size=1,
    max_size=60,
)


def _round_half_up(t: dt.datetime) -> dt.datetime:
    base = t.replace(microsecond=0)
    return base + dt.timedelta(seconds=1) if t.microsecond >= 500_000 else base


@settings(max_examples=5, deadline=None)
@given(times)
def test_round_and_bucket_match_wall_clock_arithmetic(spark, values):
    df = spark.createDataFrame([(t,) for t in values], "t timestamp_ntz")
    got = df.select("t", round_second("t").alias("r"), hour_bucket("t").alias("h")).collect()
    for row in got:
        assert row.r == _round_half_up(row.t)
        assert row.h == row.t.replace(minute=0, second=0, microsecond=0)
