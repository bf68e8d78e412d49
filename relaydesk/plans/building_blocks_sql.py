"""Expected-result SQL for the building blocks, written for DuckDB over the same tables.

Each statement says in plain SQL what one function of ``building_blocks``
returns for the standard parameters; the tests run both and compare.
"""

from __future__ import annotations

import datetime as _dt

from relaydesk.plans.sms_report_sql import deliveries_sql, summary_sql

SMS_REPORTS = """
SELECT id, inserted, json_extract_string(entity, '$.successful') AS successful,
       json_extract_string(el, '$.smsConfigurationId') AS sms_configuration_id,
       json_extract_string(el, '$.destination') AS destination
FROM (SELECT id, inserted, entity, unnest(json_extract(entity, '$.result.transferReports[*]')) AS el
      FROM service_task_result
      WHERE json_extract_string(entity, '$.entityType') = 'smsOutboundTransferResult')"""

FQDN = "SELECT id, json_extract_string(entity, '$.fqdn') AS fqdn FROM app"

UUID_KEY_SQL = """
SELECT id, json_extract_string(entity, '$.appId') AS app_id_raw,
       CAST(CAST(json_extract_string(entity, '$.appId') AS UUID) AS VARCHAR) AS app_id
FROM sms_outbound_configuration"""

TEXT_PREFIX_SQL = f"SELECT id, '''' || destination AS destination FROM ({SMS_REPORTS})"

PARAM_DEFAULT_SQL = f"""
WITH params(raw) AS (VALUES ('@all'), ('all'), ('notify-hub.example.com'), ('@'), (''), (NULL), (' @x')),
resolved AS (SELECT raw, CASE WHEN raw LIKE '@%' THEN 'all' ELSE raw END AS value FROM params)
SELECT raw, value,
       (SELECT count(*) FROM ({FQDN}) t
        WHERE t.fqdn IS NOT NULL
          AND (t.fqdn = value OR (value = 'all' AND t.fqdn <> 'loadtest.example.net'))) AS tenants
FROM resolved"""

TARGET_DATE_SQL = """
WITH params(raw, day) AS (VALUES ('2025-03-14', DATE '2025-03-14'), ('2025-3-4', DATE '2025-03-04'),
                                 ('@dateto', current_date), (NULL, current_date))
SELECT raw, day,
       (SELECT count(*) FROM service_task_result r
        WHERE r.inserted > CAST(day AS TIMESTAMP) AND r.inserted < CAST(day + 1 AS TIMESTAMP)) AS results
FROM params"""

DAY_BOUNDS_SQL = """
SELECT DISTINCT CAST(inserted AS DATE) AS day, CAST(CAST(inserted AS DATE) AS TIMESTAMP) AS lo,
       CAST(CAST(inserted AS DATE) + 1 AS TIMESTAMP) AS hi
FROM service_task_result WHERE inserted IS NOT NULL"""

ROUND_SECOND_SQL = """
SELECT id, inserted, date_trunc('second', inserted + INTERVAL 500 MILLISECOND) AS rounded
FROM service_task_result"""

HOUR_BUCKET_SQL = "SELECT id, inserted, date_trunc('hour', inserted) AS hoursent FROM service_task_result"

SCALAR_CAST_SQL = """
SELECT id, CAST(version_number AS VARCHAR) AS version_text, CAST(version_introduced AS INTEGER) AS version_int
FROM app"""

JSON_EXPLODE_SQL = SMS_REPORTS

JSON_TEXT_SQL = """
SELECT id, json_extract_string(entity, '$.name') AS name, json_extract_string(entity, '$.appId') AS app_id
FROM sms_outbound_configuration"""

JSON_PATH_SQL = "SELECT id, json_extract_string(entity, '$.task.text') AS messagetext FROM service_task_request"

JOIN_GATEWAY_SQL = f"""
SELECT r.id, r.destination, g.id AS gateway_id, json_extract_string(g.entity, '$.name') AS sms_driver_name
FROM ({SMS_REPORTS}) r
JOIN sms_outbound_configuration g ON CAST(r.sms_configuration_id AS UUID) = CAST(g.id AS UUID)"""

JOIN_TENANT_SQL = """
SELECT g.id AS gateway_id, json_extract_string(g.entity, '$.name') AS sms_driver_name, a.id AS app_id,
       json_extract_string(a.entity, '$.fqdn') AS fqdn
FROM sms_outbound_configuration g
JOIN app a ON TRY_CAST(json_extract_string(g.entity, '$.appId') AS UUID) = CAST(a.id AS UUID)"""

JOIN_REQUEST_SQL = """
SELECT r.id, q.id AS request_id, json_extract_string(q.entity, '$.task.text') AS messagetext
FROM service_task_result r JOIN service_task_request q ON r.service_task_request_fk = q.id"""

GROUP_COUNT_SQL = """
SELECT json_extract_string(entity, '$.entityType') AS entity_type,
       json_extract_string(entity, '$.successful') AS successful, count(*) AS n
FROM service_task_result GROUP BY ALL"""

GLOBAL_COUNT_SQL = "SELECT count(*) AS count FROM service_task_result"

SORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fqdn NULLS LAST, id) AS INTEGER) AS position, id, fqdn
FROM ({FQDN}) ORDER BY position"""

TABLE_SCAN_SQL = """
SELECT id, inserted, service_task_request_fk,
       json_extract_string(entity, '$.entityType') AS entity_type,
       json_extract_string(entity, '$.successful') AS successful,
       json_extract_string(entity, '$.error') AS error,
       CASE WHEN json_type(entity, '$.result.transferReports') = 'ARRAY'
            THEN CAST(json_array_length(entity, '$.result.transferReports') AS INTEGER) END AS report_count
FROM service_task_result"""

FILTER_DAY_SQL = """
SELECT id, inserted FROM service_task_result
WHERE inserted > TIMESTAMP '2025-03-14 00:00:00' AND inserted < TIMESTAMP '2025-03-15 00:00:00'"""

FILTER_ENTITY_TYPE_SQL = """
SELECT id, inserted FROM service_task_result
WHERE json_extract_string(entity, '$.entityType') = 'smsOutboundTransferResult'"""

FILTER_TENANT_SQL = f"""
SELECT 'all' AS tenant, id, fqdn FROM ({FQDN}) WHERE fqdn IS NOT NULL AND fqdn <> 'loadtest.example.net'
UNION ALL
SELECT 'notify-hub.example.com', id, fqdn FROM ({FQDN}) WHERE fqdn = 'notify-hub.example.com'"""

FILTER_EXCLUDED_SQL = f"SELECT id, fqdn FROM ({FQDN}) WHERE fqdn IS NOT NULL AND fqdn <> 'loadtest.example.net'"

FILTER_FAILURES_SQL = """
SELECT id, json_extract_string(entity, '$.successful') AS successful FROM service_task_result
WHERE json_extract_string(entity, '$.successful') IS NOT NULL
  AND json_extract_string(entity, '$.successful') <> 'true'"""

STRINGIFY_SQL = """
SELECT id, CAST(inserted AS VARCHAR) AS inserted, entity, service_task_request_fk FROM service_task_result"""

CONSTANT_ROW_SQL = """
SELECT 'none' AS src, 'a' AS a1, 'a' AS a2, 'a' AS a3, 'a' AS a4, 'a' AS a5, 'a' AS a6, 'a' AS a7, 'a' AS a8, 'a' AS a9
UNION ALL
SELECT 'app', 'a', 'a', 'a', 'a', 'a', 'a', 'a', 'a', 'a' FROM app"""


def positional_columns_sql(day: _dt.date, excluded) -> str:
    return f"SELECT fqdn AS column1, sms_driver_name AS column2, fqdn AS column3 FROM ({deliveries_sql(day, excluded)})"


def _summary_text(day: _dt.date, excluded) -> str:
    return f"""
SELECT successful AS column1, fqdn AS column2, sms_driver_name AS column3,
       strftime(hoursent, '%Y-%m-%d %H:%M:%S') AS column4, CAST(sms_sent_counter AS VARCHAR) AS column5
FROM ({summary_sql(day, excluded)})"""


def null_pad_sql(day: _dt.date, excluded) -> str:
    return f"""
SELECT *, CAST(NULL AS VARCHAR) AS column6, CAST(NULL AS VARCHAR) AS column7,
       CAST(NULL AS VARCHAR) AS column8, CAST(NULL AS VARCHAR) AS column9
FROM ({_summary_text(day, excluded)})"""


def header_row_sql(day: _dt.date, excluded) -> str:
    return f"""
SELECT 'successful' AS column1, 'fqdn' AS column2, 'sms_driver_name' AS column3, 'hoursent' AS column4,
       'sms_sent_counter' AS column5
UNION ALL {_summary_text(day, excluded)}"""
