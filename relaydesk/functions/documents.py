"""Schemas and readers for the JSON documents stored in the ``entity`` columns.

Every source table keeps its payload as JSON text.  Each document is parsed
once with ``from_json`` against a declared schema that names only the paths
the reports read, so Catalyst prunes everything else and the parse stays
inside whole-stage code generation.  Fields declared as ``StringType`` come
back as unquoted text; a JSON ``true`` becomes ``'true'`` and a JSON null or
missing key becomes NULL, which is exactly what the reports need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

TRANSFER_REPORT_SCHEMA = StructType(
    [
        StructField("smsConfigurationId", StringType()),
        StructField("destination", StringType()),
        StructField("status", StringType()),
    ]
)

RESULT_SCHEMA = StructType(
    [
        StructField("entityType", StringType()),
        StructField("successful", StringType()),
        StructField("error", StringType()),
        StructField("attempt", StringType()),
        StructField(
            "result",
            # Elements stay JSON text, so one odd element cannot void the others.
            StructType([StructField("transferReports", ArrayType(StringType()))]),
        ),
    ]
)

GATEWAY_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("appId", StringType()),
        StructField("senderId", StringType()),
    ]
)

TENANT_SCHEMA = StructType([StructField("fqdn", StringType())])

REQUEST_SCHEMA = StructType(
    [
        StructField("taskType", StringType()),
        StructField("task", StructType([StructField("text", StringType())])),
    ]
)

# Result documents of this type are SMS delivery attempts.
SMS_RESULT_TYPE = "smsOutboundTransferResult"


def parse_document(col: Column | str, schema: StructType) -> Column:
    """Parse a JSON text column into a struct of the declared schema."""
    return F.from_json(F.col(col) if isinstance(col, str) else col, schema)


def json_text(col: Column | str, key: str) -> Column:
    """Top-level field of a JSON document as unquoted text (``doc ->> key``).

    Reads one path without a declared schema; use ``parse_document`` when a
    query reads several paths of the same document.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.get_json_object(c, f"$.{key}")


def json_path(col: Column | str, *path: str) -> Column:
    """Nested field of a JSON document as text (``doc -> a -> b ->> c``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get_json_object(c, "$." + ".".join(path))

