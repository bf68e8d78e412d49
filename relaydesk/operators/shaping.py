"""Shape any result into rows of the all-text report table.

The report table has ``column1`` … ``column9``, all nullable text.  A result is
rendered cell by cell as text (``stringify``), renamed by position
(``positional_columns``), padded with NULL columns up to the table's width
(``null_pad``) and, when asked, preceded by one row holding its original column
names (``with_header``).  Every step is one projection or a union with a
one-row relation, so the shaping never leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_WIDTH = 9


def report_column_names(width: int = REPORT_WIDTH) -> list[str]:
    return [f"column{i}" for i in range(1, width + 1)]


def cell_text(col: Column, dtype: T.DataType) -> Column:
    """Render one value as report text; NULL stays NULL.

    Strings pass unchanged; numbers, decimals, dates and zoneless timestamps
    use Spark's text form (a timestamp's fraction appears only when nonzero,
    without trailing zeros); booleans are 't' and 'f'; zoned timestamps carry
    their offset; binary is '\\x' and hex digits; nested values are JSON.
    """
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("t")).when(~col, F.lit("f"))
    if isinstance(dtype, T.TimestampType):
        return F.concat(col.cast("string"), F.date_format(col, "x"))
    if isinstance(dtype, T.BinaryType):
        return F.concat(F.lit("\\x"), F.lower(F.hex(col)))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return F.to_json(col)
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast("string")
    return col.cast("string")


def stringify(df: DataFrame) -> DataFrame:
    """Every cell as text, columns and names in order (duplicate names allowed)."""
    fields = df.schema.fields
    positional = df.toDF(*[f"_c{i}" for i in range(len(fields))])
    rendered = positional.select(
        *[cell_text(F.col(f"_c{i}"), f.dataType).alias(f"_c{i}") for i, f in enumerate(fields)]
    )
    return rendered.toDF(*[f.name for f in fields])


def positional_columns(df: DataFrame) -> DataFrame:
    """Rename columns to column1 … columnN by position; types unchanged."""
    return df.toDF(*report_column_names(len(df.columns)))


def null_pad(df: DataFrame, width: int = REPORT_WIDTH) -> DataFrame:
    """Add NULL text columns so a positional result fills ``width`` columns."""
    n = len(df.columns)
    if n > width:
        raise ValueError(f"result has {n} columns, the report table holds {width}")
    missing = [F.lit(None).cast("string").alias(f"column{i}") for i in range(n + 1, width + 1)]
    return df.select(*[F.col(c) for c in df.columns], *missing)


def header_relation(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row holding ``names`` in column1 … columnN."""
    return spark.range(1).select(*[F.lit(n).alias(f"column{i}") for i, n in enumerate(names, start=1)])


def with_header(df: DataFrame, names: list[str], header_flag: str | None = None) -> DataFrame:
    """Union a header row (the original names) with the positional text rows.

    ``header_flag`` optionally names an extra boolean column marking the header,
    used to count data rows and header rows separately during a write.
    """
    spark = df.sparkSession
    header = header_relation(spark, names)
    body = df
    if header_flag:
        header = header.withColumn(header_flag, F.lit(True))
        body = body.withColumn(header_flag, F.lit(False))
    return header.unionByName(body)


def shape_for_report(df: DataFrame, header: bool, width: int = REPORT_WIDTH) -> DataFrame:
    """Text, positional names, optional header and NULL padding, in that order."""
    names = list(df.columns)
    body = positional_columns(stringify(df))
    if header:
        body = with_header(body, names)
    return null_pad(body, width)
