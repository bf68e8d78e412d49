"""Source tables of the messaging platform, read with declared schemas.

Tables are Parquet directories (or catalog tables) named after the platform's
entities.  Reading with an explicit schema avoids a schema-inference pass over
every file footer on a large table and pins column types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

APP = "app"
GATEWAY = "sms_outbound_configuration"
REQUEST = "service_task_request"
RESULT = "service_task_result"
REPORT = "public_report"
CALLING_CODE = "country_calling_code"

SCHEMAS: dict[str, StructType] = {
    APP: StructType(
        [
            StructField("id", StringType()),
            StructField("entity", StringType()),
            StructField("version_introduced", IntegerType()),
            StructField("version_number", IntegerType()),
            StructField("app_version_fk", StringType()),
            StructField("app_release_fk", StringType()),
        ]
    ),
    GATEWAY: StructType([StructField("id", StringType()), StructField("entity", StringType())]),
    REQUEST: StructType([StructField("id", StringType()), StructField("entity", StringType())]),
    RESULT: StructType(
        [
            StructField("id", StringType()),
            StructField("inserted", TimestampNTZType()),
            StructField("entity", StringType()),
            StructField("service_task_request_fk", StringType()),
        ]
    ),
    REPORT: StructType([StructField(f"column{i}", StringType()) for i in range(1, 10)]),
    CALLING_CODE: StructType([StructField("calling_code", StringType()), StructField("country", StringType())]),
}


def table_path(base: str, name: str) -> str:
    """Location of a table under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table from ``base`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base, name))


@dataclass(frozen=True)
class SourceTables:
    """The four tables the delivery reports read."""

    results: DataFrame
    gateways: DataFrame
    tenants: DataFrame
    requests: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, base: str) -> SourceTables:
        return cls(
            results=read_table(spark, base, RESULT),
            gateways=read_table(spark, base, GATEWAY),
            tenants=read_table(spark, base, APP),
            requests=read_table(spark, base, REQUEST),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> SourceTables:
        def name(t: str) -> str:
            return f"{database}.{t}" if database else t

        return cls(
            results=spark.table(name(RESULT)),
            gateways=spark.table(name(GATEWAY)),
            tenants=spark.table(name(APP)),
            requests=spark.table(name(REQUEST)),
        )

    def register_views(self) -> None:
        """Expose the tables to ``spark.sql`` under their platform names."""
        self.results.createOrReplaceTempView(RESULT)
        self.gateways.createOrReplaceTempView(GATEWAY)
        self.tenants.createOrReplaceTempView(APP)
        self.requests.createOrReplaceTempView(REQUEST)
