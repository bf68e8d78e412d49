"""Result documents the SMS reports cannot read, set aside before a report runs.

A report that meets an unreadable document either fails (a malformed
gateway key) or silently loses deliveries (a NULL document, a transfer-report
field that is not an array).  ``find_unreadable`` names each such row with a
reason; ``quarantine`` writes those rows to their own table and returns the
rows that remain, so the reports can run on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from relaydesk.functions.documents import parse_document
from relaydesk.functions.keys import uuid_is_valid

NULL_ENTITY = "null_entity"
NOT_AN_ARRAY = "not_an_array"
MALFORMED_ID = "malformed_id"

# The transfer-report field is read as raw JSON text so its JSON type can be told.
_CHECK_SCHEMA = StructType(
    [
        StructField("entityType", StringType()),
        StructField("result", StructType([StructField("transferReports", StringType())])),
    ]
)
_ELEMENTS_SCHEMA = ArrayType(StringType())

QUARANTINE_COLUMNS = ["id", "reason", "inserted", "entity_type"]


def find_unreadable(results: DataFrame) -> DataFrame:
    """One row per distinct (result id, reason) for rows failing a check.

    Reasons: ``null_entity`` (no document), ``not_an_array`` (the
    transfer-report field is present, not JSON null and not an array) and
    ``malformed_id`` (an element names its gateway with text that is not a
    UUID in an accepted form).  A row may fail several checks.
    """
    doc = parse_document("entity", _CHECK_SCHEMA)
    parsed = results.select("id", "inserted", "entity", doc.alias("doc"))
    raw = F.col("doc.result.transferReports")
    # The JSON type comes from the document itself: as text, a string "[1]" looks like an array.
    field = F.try_variant_get(F.try_parse_json("entity"), "$.result.transferReports", "variant")
    is_array = F.startswith(F.schema_of_variant(field), F.lit("ARRAY"))
    gateway_id = lambda element: F.get_json_object(element, "$.smsConfigurationId")
    bad_id = is_array & F.exists(
        F.from_json(raw, _ELEMENTS_SCHEMA), lambda e: gateway_id(e).isNotNull() & ~uuid_is_valid(gateway_id(e))
    )
    checks = F.array(
        F.when(F.col("entity").isNull(), F.lit(NULL_ENTITY)),
        F.when(raw.isNotNull() & ~F.coalesce(is_array, F.lit(False)), F.lit(NOT_AN_ARRAY)),
        F.when(F.coalesce(bad_id, F.lit(False)), F.lit(MALFORMED_ID)),
    )
    flagged = parsed.select(
        "id", "inserted", F.col("doc.entityType").alias("entity_type"), F.explode(F.array_compact(checks)).alias("reason")
    )
    # Repeated stored rows are identical, so a distinct on all columns collapses them.
    return flagged.select(*QUARANTINE_COLUMNS).distinct()


def quarantine(spark: SparkSession, results: DataFrame, path: str) -> DataFrame:
    """Write the unreadable rows to ``path`` and return the remaining result rows.

    The quarantine table is written in full before the remaining rows are
    defined, so a report reading them never sees a half-decided split.
    """
    find_unreadable(results).write.mode("overwrite").parquet(path)
    bad_ids = spark.read.parquet(path).select("id").distinct()
    return results.join(bad_ids, "id", "left_anti")
