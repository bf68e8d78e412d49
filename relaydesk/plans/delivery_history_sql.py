"""Expected-result SQL for the whole-history analytics, written for DuckDB.

Each statement says what one function of ``delivery_history`` returns, in
plain SQL over the same tables; the tests run both and compare.  The base
relation is the daily report's deliveries without day bounds, keeping the
result id, the stored gateway id and the unrounded time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from string import Template

from relaydesk.plans.sms_report_sql import _sql_list

ALL_SPAN_SQL = Template(
    """
WITH results AS (
  SELECT id, inserted, entity, service_task_request_fk
  FROM service_task_result
  WHERE json_extract_string(entity, '$$.entityType') = 'smsOutboundTransferResult'
), reports AS (
  SELECT id, inserted, service_task_request_fk,
         json_extract_string(entity, '$$.successful') AS successful,
         json_extract_string(entity, '$$.error') AS error,
         json_extract_string(entity, '$$.attempt') AS attempt,
         unnest(json_extract(entity, '$$.result.transferReports[*]')) AS el
  FROM results
), gateways AS (
  SELECT id AS gateway_id, CAST(id AS UUID) AS gateway_key,
         json_extract_string(entity, '$$.name') AS sms_driver_name,
         CAST(json_extract_string(entity, '$$.appId') AS UUID) AS app_key
  FROM sms_outbound_configuration
), tenants AS (
  SELECT CAST(id AS UUID) AS tenant_key, json_extract_string(entity, '$$.fqdn') AS fqdn
  FROM app
)
SELECT t.fqdn, g.sms_driver_name,
       date_trunc('second', r.inserted + INTERVAL 500 MILLISECOND) AS inserted,
       date_trunc('hour', r.inserted) AS hoursent,
       '''' || json_extract_string(r.el, '$$.destination') AS destination,
       r.successful, r.error, r.service_task_request_fk,
       r.id, g.gateway_id, r.inserted AS inserted_raw,
       json_extract_string(r.el, '$$.status') AS transfer_status, r.attempt
FROM reports r
JOIN gateways g ON CAST(json_extract_string(r.el, '$$.smsConfigurationId') AS UUID) = g.gateway_key
JOIN tenants t ON g.app_key = t.tenant_key
WHERE t.fqdn IS NOT NULL AND t.fqdn NOT IN ($excluded)
"""
)

FAILED = "(successful IS NOT NULL AND successful <> 'true')"


def all_span_sql(excluded: Sequence[str]) -> str:
    return ALL_SPAN_SQL.substitute(excluded=_sql_list(excluded))


def summary_all_days_sql(excluded: Sequence[str]) -> str:
    return f"""
SELECT successful, fqdn, sms_driver_name, hoursent, CAST(count(*) AS INTEGER) AS sms_sent_counter
FROM ({all_span_sql(excluded)}) d
GROUP BY ALL
ORDER BY successful NULLS LAST, fqdn NULLS LAST, sms_driver_name NULLS LAST, hoursent NULLS LAST"""


def tenant_daily_totals_sql(excluded: Sequence[str]) -> str:
    return f"""
SELECT fqdn, CAST(inserted_raw AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE {FAILED}) AS failures,
       count(*) FILTER (WHERE successful IS NULL) AS unknown,
       CAST(count(*) FILTER (WHERE {FAILED}) AS DOUBLE) / count(*) AS failure_rate
FROM ({all_span_sql(excluded)}) d GROUP BY ALL"""


def gateway_failure_rate_sql(excluded: Sequence[str]) -> str:
    return f"""
SELECT gateway_id, any_value(sms_driver_name) AS sms_driver_name, any_value(fqdn) AS fqdn,
       count(*) AS deliveries, count(*) FILTER (WHERE {FAILED}) AS failures,
       CAST(count(*) FILTER (WHERE {FAILED}) AS DOUBLE) / count(*) AS failure_rate
FROM ({all_span_sql(excluded)}) d GROUP BY gateway_id"""


def error_breakdown_sql(excluded: Sequence[str]) -> str:
    return f"""
SELECT fqdn, error, count(*) AS failures
FROM ({all_span_sql(excluded)}) d WHERE {FAILED} GROUP BY ALL"""


def hourly_profile_sql(excluded: Sequence[str]) -> str:
    return f"""
SELECT fqdn, CAST(hour(inserted_raw) AS INTEGER) AS hour, count(*) AS deliveries,
       count(*) FILTER (WHERE {FAILED}) AS failures
FROM ({all_span_sql(excluded)}) d GROUP BY ALL"""


def top_destinations_sql(excluded: Sequence[str], n: int = 10) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, destination) AS INTEGER) AS rank,
       destination, deliveries
FROM (SELECT destination, count(*) AS deliveries FROM ({all_span_sql(excluded)}) d
      WHERE destination IS NOT NULL GROUP BY destination)
ORDER BY deliveries DESC, destination LIMIT {n}"""


def orphan_deliveries_sql(excluded: Sequence[str]) -> str:
    return f"""
SELECT fqdn, sms_driver_name, inserted, hoursent, destination, successful, error,
       CASE WHEN service_task_request_fk IS NULL THEN 'null_fk' ELSE 'unknown_request' END AS reason
FROM ({all_span_sql(excluded)}) d
WHERE service_task_request_fk IS NULL
   OR NOT EXISTS (SELECT 1 FROM service_task_request q WHERE q.id = d.service_task_request_fk)"""


UNMATCHED_SQL = """
WITH reports AS (
  SELECT id, json_extract_string(el, '$.smsConfigurationId') AS sms_configuration_id
  FROM (SELECT id, unnest(json_extract(entity, '$.result.transferReports[*]')) AS el
        FROM service_task_result
        WHERE json_extract_string(entity, '$.entityType') = 'smsOutboundTransferResult')
), gw AS (
  SELECT CAST(g.id AS UUID) AS gateway_key, t.id IS NOT NULL AS has_tenant,
         json_extract_string(t.entity, '$.fqdn') AS fqdn
  FROM sms_outbound_configuration g
  LEFT JOIN app t ON CAST(t.id AS UUID) = TRY_CAST(json_extract_string(g.entity, '$.appId') AS UUID)
)
SELECT id, sms_configuration_id, reason FROM (
  SELECT r.id, r.sms_configuration_id,
         CASE WHEN r.sms_configuration_id IS NULL THEN 'no_gateway_id'
              WHEN gw.gateway_key IS NULL THEN 'unknown_gateway'
              WHEN NOT gw.has_tenant THEN 'no_tenant'
              WHEN gw.fqdn IS NULL THEN 'no_fqdn' END AS reason
  FROM reports r LEFT JOIN gw ON TRY_CAST(r.sms_configuration_id AS UUID) = gw.gateway_key
) WHERE reason IS NOT NULL"""

DUPLICATE_RESULTS_SQL = """
SELECT id, count(*) AS copies FROM service_task_result GROUP BY id HAVING count(*) > 1"""

REQUEST_RETRIES_SQL = """
SELECT service_task_request_fk AS request_id, count(DISTINCT r.id) AS results,
       min(inserted) AS first_inserted, max(inserted) AS last_inserted
FROM service_task_result r
WHERE service_task_request_fk IN (SELECT id FROM service_task_request)
GROUP BY service_task_request_fk HAVING count(DISTINCT r.id) >= 2"""

# DuckDB reads a single Parquet file in stored order when ordering is preserved.
LATE_RESULTS_SQL = """
WITH stored AS (
  SELECT id, inserted, file_row_number AS pos
  FROM read_parquet($path, file_row_number = true)
), judged AS (
  SELECT id, inserted,
         max(inserted) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM stored
)
SELECT id, inserted, (epoch_us(m) - epoch_us(inserted)) / 1e6 AS lateness_seconds
FROM judged WHERE epoch_us(m) - epoch_us(inserted) > 3600 * 1e6"""


def late_results_sql(path: str) -> str:
    return LATE_RESULTS_SQL.replace("$path", "'" + path.replace("'", "''") + "'")


def destination_first_seen_sql(excluded: Sequence[str], first: _dt.date, last: _dt.date) -> str:
    return f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) s(d)
), inside AS (
  SELECT destination, CAST(inserted_raw AS DATE) AS day FROM ({all_span_sql(excluded)}) x
  WHERE destination IS NOT NULL
    AND inserted_raw > CAST(CAST(inserted_raw AS DATE) AS TIMESTAMP)
    AND CAST(inserted_raw AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'
), firsts AS (SELECT destination, min(day) AS day FROM inside GROUP BY destination)
SELECT days.day, count(f.destination) AS new_destinations,
       CAST(sum(count(f.destination)) OVER (ORDER BY days.day) AS BIGINT) AS cumulative
FROM days LEFT JOIN firsts f ON f.day = days.day GROUP BY days.day ORDER BY days.day"""

# The last result is the latest time, then the highest id; a fixed-width time
# text followed by the id orders exactly that way.
RETRY_OUTCOMES_SQL = """
WITH per_result AS (
  SELECT service_task_request_fk AS request_id, id, min(inserted) AS inserted,
         max(json_extract_string(entity, '$.successful')) AS successful
  FROM service_task_result
  WHERE service_task_request_fk IN (SELECT id FROM service_task_request)
  GROUP BY ALL
)
SELECT request_id, count(*) AS results, min(inserted) AS first_inserted, max(inserted) AS last_inserted,
       arg_max_null(successful, strftime(inserted, '%Y-%m-%d %H:%M:%S.%f') || id) AS last_successful,
       arg_max_null(coalesce(successful = 'true', false), strftime(inserted, '%Y-%m-%d %H:%M:%S.%f') || id)
         AND count(*) FILTER (WHERE successful IS NULL OR successful <> 'true') > 0 AS recovered
FROM per_result GROUP BY request_id HAVING count(*) >= 2"""


def gateway_daily_sla_sql(excluded: Sequence[str], target: float) -> str:
    return f"""
SELECT gateway_id, CAST(inserted_raw AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE successful = 'true') AS successes,
       CAST(count(*) FILTER (WHERE successful = 'true') AS DOUBLE) / count(*) AS success_rate,
       CAST(count(*) FILTER (WHERE successful = 'true') AS DOUBLE) / count(*) >= {target} AS met_target
FROM ({all_span_sql(excluded)}) d GROUP BY ALL"""


def transfer_status_agreement_sql(excluded: Sequence[str]) -> str:
    sent = "upper(trim(transfer_status)) = 'SENT'"
    failed = "upper(trim(transfer_status)) = 'FAILED'"
    return f"""
SELECT gateway_id, any_value(sms_driver_name) AS sms_driver_name, any_value(fqdn) AS fqdn,
       count(*) AS deliveries,
       count(transfer_status) AS with_status,
       count(*) FILTER (WHERE {sent} AND {FAILED}) AS sent_but_failed,
       count(*) FILTER (WHERE {failed} AND successful = 'true') AS failed_but_succeeded,
       count(*) FILTER (WHERE transfer_status IS NOT NULL AND successful IS NULL) AS status_without_outcome,
       CASE WHEN count(transfer_status) > 0 THEN
         CAST(count(*) FILTER (WHERE ({sent} AND {FAILED}) OR ({failed} AND successful = 'true')) AS DOUBLE)
           / count(transfer_status) END AS disagreement_rate
FROM ({all_span_sql(excluded)}) d GROUP BY gateway_id"""


def attempt_success_sql(excluded: Sequence[str]) -> str:
    return f"""
SELECT gateway_id, any_value(sms_driver_name) AS sms_driver_name, any_value(fqdn) AS fqdn, attempt,
       count(*) AS deliveries,
       count(*) FILTER (WHERE successful = 'true') AS successes,
       count(*) FILTER (WHERE {FAILED}) AS failures,
       CAST(count(*) FILTER (WHERE successful = 'true') AS DOUBLE) / count(*) AS success_rate
FROM ({all_span_sql(excluded)}) d GROUP BY gateway_id, attempt"""
