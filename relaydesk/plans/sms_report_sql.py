"""Expected-result SQL for the SMS report, written for DuckDB over the same tables.

These state what each report returns in plain SQL, independent of the
DataFrame plans in ``sms_report``; the test suite runs both and compares.
Templates take ``$lo`` and ``$hi`` (the open day bounds) and ``$excluded``
(a SQL list of excluded host names); the tenant scope is 'all' or one name.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from string import Template

SMS_DELIVERIES_SQL = Template(
    """
WITH results AS (
  SELECT inserted, entity, service_task_request_fk
  FROM service_task_result
  WHERE inserted > TIMESTAMP '$lo' AND inserted < TIMESTAMP '$hi'
    AND json_extract_string(entity, '$$.entityType') = 'smsOutboundTransferResult'
), reports AS (
  SELECT inserted, service_task_request_fk,
         json_extract_string(entity, '$$.successful') AS successful,
         json_extract_string(entity, '$$.error') AS error,
         unnest(json_extract(entity, '$$.result.transferReports[*]')) AS el
  FROM results
), gateways AS (
  SELECT CAST(id AS UUID) AS gateway_key,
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
       r.successful, r.error, r.service_task_request_fk
FROM reports r
JOIN gateways g ON CAST(json_extract_string(r.el, '$$.smsConfigurationId') AS UUID) = g.gateway_key
JOIN tenants t ON g.app_key = t.tenant_key
WHERE $tenant_filter
"""
)

SMS_COUNT_SQL = Template("SELECT count(*) AS count FROM ($deliveries) d")

SMS_SUMMARY_SQL = Template(
    """
SELECT successful, fqdn, sms_driver_name, hoursent, CAST(count(*) AS INTEGER) AS sms_sent_counter
FROM ($deliveries) d
GROUP BY successful, fqdn, sms_driver_name, hoursent
ORDER BY successful NULLS LAST, fqdn NULLS LAST, sms_driver_name NULLS LAST, hoursent NULLS LAST
"""
)

SMS_DETAIL_SQL = Template(
    """
SELECT d.fqdn, d.sms_driver_name, d.inserted, d.hoursent, d.destination, d.successful, d.error,
       json_extract_string(q.entity, '$$.task.text') AS messagetext
FROM ($deliveries) d
JOIN service_task_request q ON q.id = d.service_task_request_fk
WHERE d.fqdn NOT IN ($excluded)
  $failures
ORDER BY d.fqdn NULLS LAST, d.inserted NULLS LAST
"""
)


def _sql_list(values: Sequence[str]) -> str:
    if not values:
        return "NULL"
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def tenant_filter(excluded: Sequence[str], tenant: str = "all") -> str:
    """SQL predicate on ``t.fqdn``: one named tenant, or all but the excluded."""
    if tenant != "all":
        return "t.fqdn = " + _sql_list([tenant])
    return f"t.fqdn IS NOT NULL AND t.fqdn NOT IN ({_sql_list(excluded)})"


def deliveries_sql(day: _dt.date, excluded: Sequence[str], tenant: str = "all") -> str:
    nxt = day + _dt.timedelta(days=1)
    return SMS_DELIVERIES_SQL.substitute(
        lo=f"{day.isoformat()} 00:00:00", hi=f"{nxt.isoformat()} 00:00:00", tenant_filter=tenant_filter(excluded, tenant)
    )


def count_sql(day: _dt.date, excluded: Sequence[str]) -> str:
    return SMS_COUNT_SQL.substitute(deliveries=deliveries_sql(day, excluded))


def summary_sql(day: _dt.date, excluded: Sequence[str], tenant: str = "all") -> str:
    return SMS_SUMMARY_SQL.substitute(deliveries=deliveries_sql(day, excluded, tenant))


def detail_sql(day: _dt.date, excluded: Sequence[str], failures_only: bool = False, tenant: str = "all") -> str:
    failures = "AND d.successful IS NOT NULL AND d.successful <> 'true'" if failures_only else ""
    return SMS_DETAIL_SQL.substitute(
        deliveries=deliveries_sql(day, excluded, tenant), excluded=_sql_list(excluded), failures=failures
    )
