"""Global sorting and range bucketing."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, StructType


def balanced_sort(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort globally, breaking ties by source partition ID so that hot keys are still split across tasks."""
    return df.orderBy(*keys, spark_partition_id())


def literal_rows(rows: Sequence[Row], schema: StructType) -> Column:
    """Convert collected rows to a literal array of structs."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    return from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})


def with_range_bucket(
    df: DataFrame,
    bucket_col: str,
    value: Column,
    boundaries: Column,
    num_boundaries: int,
) -> DataFrame:
    """Add ``bucket_col``, the number of sorted literal ``boundaries`` less than or equal to each row's ``value``.

    Uses a binary search, unrolled into one projection per step so that it stays in whole-stage codegen.
    """
    bucket = col(bucket_col)
    bucketed = df.withColumns({"_sought": value, bucket_col: lit(0)})
    for stride in (2**power for power in reversed(range(num_boundaries.bit_length()))):
        should_advance = get(boundaries, bucket + (stride - 1)) <= col("_sought")
        bucketed = bucketed.withColumn(
            bucket_col, bucket + when(should_advance, stride).otherwise(0)
        )
    # The explode blocks predicate pushdown. A filter on the bucket would otherwise double in size at each step.
    return bucketed.drop("_sought").withColumn(bucket_col, explode(array(bucket)))
