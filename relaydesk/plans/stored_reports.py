"""Stored report queries: SQL text in Spark's dialect with bound parameters.

A stored report is SQL text kept outside the code, run over the source tables
registered as views under their platform names.  Parameters are named
markers (``:day``, ``:tenant``, ``:excluded``) bound by Spark, never spliced
into the text.  The unset forms of a parameter (NULL or text starting with
'@') take their defaults inside the SQL: the day means today, the tenant
'all'.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.sources.tables import SourceTables

# The day's deliveries, which the stored reports below start from.  Gateway and
# tenant keys are compared as UUID values: hyphens and braces optional, case ignored.
_DELIVERIES_SQL = r"""
WITH keyed_gateways AS (
  SELECT lower(regexp_replace(id, '^[{]?([0-9a-fA-F]{8})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{12})[}]?\\z', '$1-$2-$3-$4-$5')) AS gateway_key,
         get_json_object(entity, '$.name') AS sms_driver_name,
         get_json_object(entity, '$.appId') AS app_id
  FROM sms_outbound_configuration
), gateways AS (
  SELECT gateway_key, sms_driver_name,
         CASE WHEN app_id RLIKE '^[{]?([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})[}]?\\z'
                   AND startswith(app_id, '{') = endswith(app_id, '}')
              THEN lower(regexp_replace(app_id, '^[{]?([0-9a-fA-F]{8})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{12})[}]?\\z', '$1-$2-$3-$4-$5'))
         END AS app_key,
         app_id
  FROM keyed_gateways
), tenants AS (
  SELECT lower(regexp_replace(id, '^[{]?([0-9a-fA-F]{8})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{12})[}]?\\z', '$1-$2-$3-$4-$5')) AS tenant_key,
         get_json_object(entity, '$.fqdn') AS fqdn
  FROM app
), day_results AS (
  SELECT r.inserted,
         from_json(r.entity, 'entityType STRING, successful STRING, result STRUCT<transferReports: ARRAY<STRING>>') AS doc
  FROM service_task_result r
  WHERE r.inserted > CAST(CASE WHEN :day IS NULL OR startswith(:day, '@') THEN current_date()
                               ELSE CAST(:day AS DATE) END AS TIMESTAMP_NTZ)
    AND r.inserted < CAST(date_add(CASE WHEN :day IS NULL OR startswith(:day, '@') THEN current_date()
                                        ELSE CAST(:day AS DATE) END, 1) AS TIMESTAMP_NTZ)
), reports AS (
  SELECT inserted, doc.successful AS successful, get_json_object(tr, '$.smsConfigurationId') AS gateway_id
  FROM day_results LATERAL VIEW explode(doc.result.transferReports) x AS tr
  WHERE doc.entityType = 'smsOutboundTransferResult'
), keyed_reports AS (
  SELECT inserted, successful,
         CASE WHEN gateway_id IS NULL THEN NULL
              WHEN gateway_id RLIKE '^[{]?([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})[}]?\\z'
                   AND startswith(gateway_id, '{') = endswith(gateway_id, '}')
              THEN lower(regexp_replace(gateway_id, '^[{]?([0-9a-fA-F]{8})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{12})[}]?\\z', '$1-$2-$3-$4-$5'))
              ELSE raise_error(concat('malformed UUID in smsConfigurationId: ', gateway_id))
         END AS gateway_key
  FROM reports
), deliveries AS (
  SELECT k.successful, t.fqdn, g.sms_driver_name,
         make_timestamp_ntz(year(k.inserted), month(k.inserted), day(k.inserted), hour(k.inserted), 0, 0) AS hoursent
  FROM keyed_reports k
  JOIN gateways g ON k.gateway_key = g.gateway_key
  LEFT JOIN tenants t ON g.app_key = t.tenant_key
  WHERE CASE WHEN g.app_id IS NOT NULL AND g.app_key IS NULL AND k.gateway_key IS NOT NULL
             THEN raise_error('malformed UUID in gateway appId')
             WHEN t.fqdn IS NULL THEN false
             WHEN :tenant IS NULL OR startswith(:tenant, '@') OR :tenant = 'all'
             THEN NOT array_contains(CAST(:excluded AS ARRAY<STRING>), t.fqdn)
             ELSE t.fqdn = :tenant END
)
"""

# The hourly SMS summary as a stored report.
SMS_SUMMARY_REPORT_SQL = _DELIVERIES_SQL + """
SELECT successful, fqdn, sms_driver_name, hoursent, CAST(count(*) AS INT) AS sms_sent_counter
FROM deliveries
GROUP BY successful, fqdn, sms_driver_name, hoursent
ORDER BY successful ASC NULLS LAST, fqdn ASC NULLS LAST, sms_driver_name ASC NULLS LAST, hoursent ASC NULLS LAST
"""

# The number of deliveries as a stored report.
SMS_COUNT_REPORT_SQL = _DELIVERIES_SQL + "SELECT count(*) AS count FROM deliveries"


def bind(value: Any) -> Any:
    """A parameter value as Spark binds it: lists become array literals."""
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(v) for v in value])
    return value


def run_stored_report(spark: SparkSession, tables: SourceTables, sql: str, params: Mapping[str, Any]) -> DataFrame:
    """Register the source tables as views and run ``sql`` with ``params`` bound by name."""
    tables.register_views()
    return spark.sql(sql, args={k: bind(v) for k, v in params.items()})
