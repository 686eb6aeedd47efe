"""CSV and JSON readers and writers. Outputs are written as parallel part files and published only when complete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, StructField, StructType

from cardlake.functions.columns import named
from cardlake.functions.csv_fields import infer_narrowest_type
from cardlake.sources.conform import conform_to_schema
from cardlake.sources.csv_records import read_fields
from cardlake.sources.files import require_replaceable
from cardlake.sources.publishing import get_published_folder, publish

# Null representations commonly written by spreadsheets, databases and DataFrame libraries.
COMMON_NULL_TOKENS = (
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
)

RFC_4180_OPTIONS = {"header": True, "escape": '"'}
PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a sentinel nullValue that never occurs in the data, so an empty field is null but "" stays an empty string.
STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "multiLine": True,
    "nullValue": "\uffffcardlake\uffff",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = (),
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Read CSV with a header, matching columns by name. Types are inferred if no schema is given.

    ``null_tokens`` are read as null in every column. ``keep_extra_columns`` is passed to ``conform_to_schema``.
    """
    raw_df = read_fields(spark, path)
    if null_tokens:
        raw_df = raw_df.select(
            *(
                when(~named(c).isin(*null_tokens), named(c)).alias(c)
                for c in raw_df.columns
            )
        )
    return conform_to_schema(
        raw_df, schema or _infer_schema(raw_df), path, keep_extra_columns
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as CSV with a header, replacing any previous output, and read it back."""
    require_replaceable(df.sparkSession, path)
    publish(
        df.sparkSession,
        path,
        df.write.mode("overwrite")
        .options(**RFC_4180_OPTIONS, **PRESERVE_WHITESPACE_OPTIONS)
        .csv,
    )
    return read_written_csv(df.sparkSession, path, df.schema)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current output of ``write_csv``. Each part file was written by one task, so it needs no splitting."""
    return conform_to_schema(
        spark.read.options(**RFC_4180_OPTIONS, **STRICT_READ_OPTIONS).csv(
            get_published_folder(spark, path)
        ),
        schema,
        path,
    )


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as JSON Lines, replacing any previous output, and read it back."""
    require_replaceable(df.sparkSession, path)
    publish(df.sparkSession, path, df.write.mode("overwrite").json)
    return read_written_json(df.sparkSession, path, df.schema)


def read_written_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current output of ``write_json``."""
    return spark.read.schema(schema).json(
        get_published_folder(spark, path), mode="FAILFAST"
    )


def _infer_schema(raw_df: DataFrame) -> StructType:
    type_names = raw_df.agg(
        *(infer_narrowest_type(named(name)) for name in raw_df.columns)
    ).first()
    return StructType(
        [
            StructField(name, DataType.fromDDL(t))
            for name, t in zip(raw_df.columns, type_names)
        ]
    )
