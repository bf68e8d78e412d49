"""Zoneless time helpers: report parameters, day bounds, rounding, hour buckets.

Event times are ``timestamp_ntz``.  Spark's ``date_trunc`` returns a zoned
timestamp and so depends on the session time zone; the helpers here rebuild
values with ``make_timestamp_ntz`` instead, which no zone can shift.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSET_PREFIX = "@"
# A day as year-month-day, month and day with or without a leading zero,
# optionally followed by a time of day, which is checked and then ignored.
_TIME_TEXT = r"[ T]([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
_DATE_TEXT = re.compile(rf"(\d{{4}})-(\d{{1,2}})-(\d{{1,2}})(?:{_TIME_TEXT})?", re.ASCII)


def param_default(value: str | None, default: str) -> str:
    """A parameter that is None or starts with '@' is unset and takes the default."""
    if value is None or str(value).startswith(UNSET_PREFIX):
        return default
    return value


def target_date(value: str | _dt.date | None) -> _dt.date:
    """The report day; unset (None or '@…') means today, resolved once per job."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = param_default(value, UNSET_PREFIX)
    if text == UNSET_PREFIX:
        return _dt.date.today()
    m = _DATE_TEXT.fullmatch(text.strip())
    if not m:
        raise ValueError(f"not a date: {value!r}")
    return _dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))


def ntz_literal(moment: _dt.date | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, folded to a constant so scans can push it."""
    if not isinstance(moment, _dt.datetime):
        moment = _dt.datetime(moment.year, moment.month, moment.day)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def day_bounds(day: _dt.date) -> tuple[Column, Column]:
    """Midnight of the day and of the next day, as ``timestamp_ntz`` literals."""
    return ntz_literal(day), ntz_literal(day + _dt.timedelta(days=1))


def day_bounds_col(day: Column) -> tuple[Column, Column]:
    """Column form of ``day_bounds`` for a date column."""
    return day.cast("timestamp_ntz"), F.date_add(day, 1).cast("timestamp_ntz")


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a second."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def round_second(ts: Column | str) -> Column:
    """Round to the nearest second, halves up."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return truncate_to_second(c + F.expr("INTERVAL 500 MILLISECONDS"))


def hour_bucket(ts: Column | str) -> Column:
    """Truncate to the start of the hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def utc_instant(ts_ntz):
    """A zoneless time as the instant with the same wall-clock time in UTC.

    Watermarks need a zoned timestamp; reading the fields in UTC keeps the
    allowance exact whatever the session time zone (no daylight-saving gaps).
    """
    return F.make_timestamp(
        F.year(ts_ntz),
        F.month(ts_ntz),
        F.dayofmonth(ts_ntz),
        F.hour(ts_ntz),
        F.minute(ts_ntz),
        F.date_part(F.lit("SECOND"), ts_ntz),
        F.lit("UTC"),
    )
