"""Expected-result SQL for ``message_accounts``, written for DuckDB."""

from __future__ import annotations

from collections.abc import Sequence

from relaydesk.plans.delivery_history_sql import FAILED, all_span_sql
from relaydesk.plans.message_accounts import GSM_DEFAULT, GSM_EXTENSION


def destination_country_failures_sql(excluded: Sequence[str]) -> str:
    return f"""
WITH d AS (
  SELECT gateway_id, sms_driver_name, {FAILED} AS failed,
         (SELECT max((length(calling_code), calling_code)) FROM country_calling_code
          WHERE calling_code <> '' AND starts_with(regexp_replace(destination, '[^0-9]', '', 'g'), calling_code))[2] AS calling_code
  FROM ({all_span_sql(excluded)})
), routes AS (
  SELECT calling_code, gateway_id, sms_driver_name, count(*) AS deliveries, count(*) FILTER (WHERE failed) AS failures
  FROM d GROUP BY ALL
)
SELECT r.calling_code, c.country, gateway_id, sms_driver_name, deliveries, failures, failures / deliveries AS failure_rate,
       sum(failures) OVER (PARTITION BY r.calling_code) / sum(deliveries) OVER (PARTITION BY r.calling_code) AS country_failure_rate,
       sum(failures) OVER (PARTITION BY gateway_id) / sum(deliveries) OVER (PARTITION BY gateway_id) AS gateway_failure_rate
FROM routes r LEFT JOIN country_calling_code c ON r.calling_code = c.calling_code"""


def _text(characters: str) -> str:
    return "'" + characters.replace("'", "''") + "'"


def tenant_message_parts_sql(excluded: Sequence[str]) -> str:
    return f"""
WITH stored AS (  -- one stored copy of each result
  SELECT * FROM service_task_result QUALIFY row_number() OVER (PARTITION BY id) = 1
), d AS (
  SELECT fqdn, CAST(date_trunc('month', inserted_raw) AS DATE) AS month, json_extract_string(q.entity, '$.task.text') AS text
  FROM ({all_span_sql(excluded).replace("FROM service_task_result", "FROM stored")}) LEFT JOIN service_task_request q ON q.id = service_task_request_fk
), sized AS (
  SELECT *, translate(text, {_text(GSM_DEFAULT + GSM_EXTENSION)}, '') = '' AS gsm,
         length(text) + length(text) - length(translate(text, {_text(GSM_EXTENSION)}, '')) AS places,
         length(text) + len(list_filter(string_split(text, ''), lambda c: ord(c) > 65535)) AS units
  FROM d
)
SELECT fqdn, month, count(*) AS deliveries,
       CAST(coalesce(sum(CASE WHEN gsm AND places <= 160 THEN 1 WHEN gsm THEN ceil(places / 153)
                              WHEN units <= 70 THEN 1 ELSE ceil(units / 67) END), 0) AS BIGINT) AS parts,
       count(*) FILTER (WHERE NOT gsm) AS unicode_deliveries, count(*) FILTER (WHERE text IS NULL) AS without_text
FROM sized GROUP BY ALL"""


UNDELIVERED_REQUESTS_SQL = """
WITH sms AS (
  SELECT service_task_request_fk AS fk, id, inserted, json_extract_string(entity, '$.successful') AS successful,
         coalesce(json_array_length(entity, '$.result.transferReports'), 0) > 0 AS attempt
  FROM service_task_result WHERE json_extract_string(entity, '$.entityType') = 'smsOutboundTransferResult'
)
SELECT q.id AS request_id,
       CASE WHEN count(s.id) = 0 THEN 'no_result' WHEN NOT bool_or(attempt) THEN 'no_report'
            WHEN count(successful) FILTER (WHERE attempt) > 0 THEN 'failed' ELSE 'unknown' END AS state,
       count(DISTINCT s.id) FILTER (WHERE attempt) AS attempts, max(inserted) AS last_inserted
FROM service_task_request q LEFT JOIN sms s ON s.fk = q.id
GROUP BY q.id HAVING NOT coalesce(bool_or(attempt AND successful = 'true'), false)"""
