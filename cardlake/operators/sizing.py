"""DataFrame size and key skew estimates. These affect performance only, not results."""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64

from cardlake.sources.scratch import materialize

MAX_SPLITS = 4096
# Spark sizes tasks by compressed bytes, but a narrow row takes about 20x as much memory in hash tables and sorts.
TASK_ROWS = 400_000
SAMPLED_ROWS_PER_SPLIT = 100
MERGE_LANES = 256
BYTE_UNITS = "bkmgtp"


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources. Sources of unknown size are treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([a-z]?)b?", setting).groups()
    return int(number) * 1024 ** BYTE_UNITS.index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's sources fit the broadcast threshold. Its plan must not multiply rows."""
    return estimate_source_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def with_accurate_size(df: DataFrame) -> DataFrame:
    """Materialize a small result if its sources are too large to broadcast, so its size estimate is reliable."""
    return df if fits_broadcast(df) else materialize(df)


def get_skew_split_count(spark: SparkSession) -> int:
    """Return the number of tasks to spread the rows of hot keys across."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SPLITS)


def get_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for in-memory processing: at least one per core, scaling with the row count."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def key_hash(keys: list[str]) -> Column:
    """Return a null-safe hash of the key columns, or a constant if there are none."""
    return xxhash64(*keys) if keys else xxhash64(lit(0))


def find_hot_keys(
    df: DataFrame, keys: list[str], *aggregates: Column, tasks: int = 1
) -> DataFrame:
    """Return the hash (``_key``) of each key that would fill more than half of an average task.

    Keys are detected in a uniform sample whose size depends on the task count rather than the data size, so
    there are at most about two per task. ``_tasks`` is how many tasks a key would fill, and ``aggregates``
    are computed over its sampled rows. Set ``tasks`` for a shuffle with more partitions than the session default.
    """
    num_splits = max(get_skew_split_count(df.sparkSession), min(tasks, MAX_SPLITS))
    rows = max(df.count(), 1)
    sample_size = min(rows, SAMPLED_ROWS_PER_SPLIT * num_splits)
    return (
        df.sample(fraction=sample_size / rows, seed=0)
        .groupBy(key_hash(keys).alias("_key"))
        .agg(
            (count("*") * num_splits / max(sample_size, 2 * num_splits)).alias(
                "_tasks"
            ),
            *aggregates,
        )
        .filter(col("_tasks") > 0.5)
    )


def sketch_merge_salt() -> Column:
    """Return a salt for grouping sketches, so that no single task merges the sketches of all input partitions."""
    return spark_partition_id() % MERGE_LANES
