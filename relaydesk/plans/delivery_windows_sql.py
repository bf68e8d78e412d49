"""Expected-result SQL for the window and share queries of ``delivery_windows``, written for DuckDB.

Brute force: each delivery is expanded into its four sliding windows, and
sessions are numbered with a running sum over per-destination gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from relaydesk.plans.delivery_history_sql import all_span_sql


def gateway_failure_sliding_sql(excluded: Sequence[str]) -> str:
    return f"""
SELECT gateway_id, s AS window_start, count(*) AS deliveries,
       count(*) FILTER (WHERE successful IS NOT NULL AND successful <> 'true') AS failures
FROM (SELECT gateway_id, successful,
             time_bucket(INTERVAL 15 MINUTE, inserted_raw) - k * INTERVAL 15 MINUTE AS s
      FROM ({all_span_sql(excluded)}) d, range(4) r(k) WHERE inserted_raw IS NOT NULL)
GROUP BY ALL"""


def destination_sessions_sql(excluded: Sequence[str]) -> str:
    return f"""
WITH flagged AS (
  SELECT destination, inserted_raw,
         CASE WHEN lag(inserted_raw) OVER w IS NULL
                OR inserted_raw - lag(inserted_raw) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM ({all_span_sql(excluded)}) d WHERE destination IS NOT NULL AND inserted_raw IS NOT NULL
  WINDOW w AS (PARTITION BY destination ORDER BY inserted_raw)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY destination ORDER BY inserted_raw ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged
)
SELECT destination, min(inserted_raw) AS session_start, max(inserted_raw) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS deliveries
FROM numbered GROUP BY destination, sid"""


def destinations_by_share_sql(excluded: Sequence[str], share: float = 0.01) -> str:
    return f"""
WITH d AS (SELECT destination FROM ({all_span_sql(excluded)}) WHERE destination IS NOT NULL)
SELECT destination, count(*) AS deliveries FROM d GROUP BY destination
HAVING count(*) >= {share} * (SELECT count(*) FROM d)"""
