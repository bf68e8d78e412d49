"""Expected-result SQL for ``quarantine.find_unreadable``, written for DuckDB."""

UUID_TEXT = (
    "'^[{]?([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})[}]?$'"
)

UNREADABLE_RESULTS_SQL = f"""
WITH r AS (SELECT id, inserted, entity, json_extract_string(entity, '$.entityType') AS entity_type
           FROM service_task_result)
SELECT DISTINCT id, reason, inserted, entity_type FROM (
  SELECT id, 'null_entity' AS reason, inserted, entity_type FROM r WHERE entity IS NULL
  UNION ALL
  SELECT id, 'not_an_array', inserted, entity_type FROM r
  WHERE json_type(entity, '$.result.transferReports') NOT IN ('ARRAY', 'NULL')
  UNION ALL
  SELECT id, 'malformed_id', inserted, entity_type FROM r
  WHERE json_type(entity, '$.result.transferReports') = 'ARRAY'
    AND len(list_filter(
          CAST(json_extract_string(entity, '$.result.transferReports[*].smsConfigurationId') AS VARCHAR[]),
          lambda x: x IS NOT NULL AND NOT (regexp_matches(x, {UUID_TEXT})
                                      AND starts_with(x, '{{') = ends_with(x, '}}')))) > 0
)"""
