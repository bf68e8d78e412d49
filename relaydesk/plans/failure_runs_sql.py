"""Expected-result SQL for ``failure_runs``, written for DuckDB: all results of a gateway or number in one order."""

from __future__ import annotations

from collections.abc import Sequence

from relaydesk.plans.delivery_history_sql import all_span_sql


def gateway_outages_sql(excluded: Sequence[str]) -> str:
    return f"""
WITH results AS (
  SELECT DISTINCT gateway_id, id, sms_driver_name, fqdn, inserted_raw, successful <> 'true' AS failed
  FROM ({all_span_sql(excluded)}) WHERE successful IS NOT NULL AND inserted_raw IS NOT NULL
), placed AS (
  SELECT *, lead(inserted_raw) OVER w AS next_at,
         count(*) FILTER (WHERE NOT failed) OVER (w ROWS UNBOUNDED PRECEDING) AS successes
  FROM results WINDOW w AS (PARTITION BY gateway_id ORDER BY inserted_raw, id)
)
SELECT gateway_id, arg_min(id, (inserted_raw, id)) AS first_result_id, any_value(sms_driver_name) AS sms_driver_name,
       any_value(fqdn) AS fqdn, min(inserted_raw) AS outage_start, max(inserted_raw) AS outage_end,
       count(*) AS failures, CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS recovered_at
FROM placed WHERE failed GROUP BY gateway_id, successes HAVING count(*) >= 3"""


def unreachable_numbers_sql(excluded: Sequence[str]) -> str:
    return f"""
WITH used AS (
  SELECT regexp_replace(destination, '[^0-9]', '', 'g') AS number, id, inserted_raw, successful <> 'true' AS failed, gateway_id
  FROM ({all_span_sql(excluded)}) WHERE successful IS NOT NULL AND inserted_raw IS NOT NULL
), successes AS (
  SELECT number, max((inserted_raw, id)) AS last_place, max(inserted_raw) AS last_success FROM used WHERE NOT failed GROUP BY number
)
SELECT u.number, count(DISTINCT u.id) AS failures, min(u.inserted_raw) AS failing_since, any_value(s.last_success) AS last_success,
       count(DISTINCT u.gateway_id) AS gateways
FROM used u LEFT JOIN successes s ON u.number = s.number
WHERE u.number <> '' AND (s.number IS NULL OR (u.inserted_raw, u.id) > s.last_place)
GROUP BY u.number HAVING count(DISTINCT u.id) >= 3"""
