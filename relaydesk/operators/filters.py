"""Row filters of the delivery reports.

Each is a plain ``DataFrame.where`` over built-in expressions, so Catalyst can
push it into the Parquet scan (day bounds) or through joins to the small
dimension side (tenant scope).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaydesk.functions.documents import SMS_RESULT_TYPE
from relaydesk.functions.timeparts import day_bounds

ALL_TENANTS = "all"


def day_predicate(ts: Column, day: _dt.date) -> Column:
    """Strictly inside the day: a time at exactly midnight belongs to no day."""
    lo, hi = day_bounds(day)
    return (ts > lo) & (ts < hi)


def filter_day(df: DataFrame, day: _dt.date, ts: str = "inserted") -> DataFrame:
    """Keep rows with ``day 00:00 < ts < day+1 00:00``, both ends open."""
    return df.where(day_predicate(F.col(ts), day))


def filter_entity_type(df: DataFrame, doc_type: Column, value: str = SMS_RESULT_TYPE) -> DataFrame:
    """Keep documents whose type text equals ``value`` exactly."""
    return df.where(doc_type == F.lit(value))


def tenant_predicate(fqdn: Column, tenant: str, excluded: Sequence[str] = ()) -> Column:
    """One tenant by name, or every tenant but the excluded ones for 'all'.

    A NULL host name never qualifies.  A tenant asked for by name is kept even
    when it is in the excluded list.
    """
    if tenant == ALL_TENANTS:
        pred = fqdn.isNotNull()
        if excluded:
            pred = pred & ~fqdn.isin(list(excluded))
        return pred
    return fqdn.isNotNull() & (fqdn == F.lit(tenant))


def filter_tenant(df: DataFrame, tenant: str, excluded: Sequence[str] = (), col: str = "fqdn") -> DataFrame:
    """Scope rows to one tenant, or to all tenants but the excluded ones."""
    return df.where(tenant_predicate(F.col(col), tenant, excluded))


def filter_excluded(df: DataFrame, excluded: Sequence[str], col: str = "fqdn") -> DataFrame:
    """Remove excluded tenants, whatever the scope: used by outputs showing message text."""
    pred = F.col(col).isNotNull()
    if excluded:
        pred = pred & ~F.col(col).isin(list(excluded))
    return df.where(pred)


def failure_predicate(status: Column) -> Column:
    """Status text other than exactly 'true'; a NULL status is not a failure."""
    return status.isNotNull() & (status != F.lit("true"))


def filter_failures(df: DataFrame, col: str = "successful") -> DataFrame:
    """Keep unsuccessful rows."""
    return df.where(failure_predicate(F.col(col)))
