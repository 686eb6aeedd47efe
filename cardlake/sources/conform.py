"""Enforce a declared schema on input DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, nullif, raise_error, when
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from cardlake.functions.columns import named
from cardlake.functions.dates import parse_date

# A cast alone would also accept Java literals such as 12d and 0x1p3.
FLOAT_PATTERN = r"(?i)\A\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity)|nan)\s*\z"


def require_columns(df: DataFrame, required_columns: list[str], source: str) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str, keep_others: bool = False
) -> DataFrame:
    """Select and cast columns in schema order, followed by any extra columns if ``keep_others`` is set.

    A missing column raises immediately. A value that cannot be cast fails the job at execution time
    instead of becoming null, regardless of the session's ANSI setting.
    """
    require_columns(df, schema.names, source)
    cast_columns = [
        _cast_or_raise(df.schema[field.name], field, source) for field in schema
    ]
    extra_columns = [
        named(name) for name in df.columns if keep_others and name not in schema.names
    ]
    return df.select(*cast_columns, *extra_columns)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def _cast_or_raise(actual: StructField, expected: StructField, source: str) -> Column:
    value = named(actual.name)
    if actual.dataType == expected.dataType:
        return value
    from_string = isinstance(actual.dataType, StringType)
    if from_string:
        value = nullif(value, lit(""))
    to_date = from_string and isinstance(expected.dataType, DateType)
    converted = parse_date(value) if to_date else value.try_cast(expected.dataType)
    is_valid = converted.isNotNull()
    if isinstance(actual.dataType, FractionalType) and isinstance(
        expected.dataType, IntegralType
    ):
        is_valid = converted == value
    elif from_string and isinstance(expected.dataType, FractionalType):
        is_valid &= value.rlike(FLOAT_PATTERN)
    message = f"{source}: column {expected.name} holds a value that is no {expected.dataType.simpleString()}: "
    cast_error = raise_error(concat(lit(message), value.cast("string")))
    return (
        when(value.isNull() | is_valid, converted)
        .otherwise(cast_error)
        .alias(expected.name)
    )
