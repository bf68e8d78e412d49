"""Expected-result SQL for the stored summaries, written for DuckDB."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from relaydesk.plans.delivery_history_sql import all_span_sql


def daily_backfill_sql(excluded: Sequence[str], first: _dt.date, last: _dt.date) -> str:
    """Each day's summary, deliveries counted on the day strictly inside whose bounds they lie."""
    return f"""
SELECT CAST(inserted_raw AS DATE) AS day, successful, fqdn, sms_driver_name, hoursent,
       CAST(count(*) AS INTEGER) AS sms_sent_counter
FROM ({all_span_sql(excluded)}) d
WHERE inserted_raw > CAST(CAST(inserted_raw AS DATE) AS TIMESTAMP)
  AND CAST(inserted_raw AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'
GROUP BY ALL"""
