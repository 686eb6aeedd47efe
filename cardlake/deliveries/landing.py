"""Read raw CSV files into the numbered lines consumed by the delivery jobs.

A delivery is either a single file whose name ends in its file id, such as ``delivery-17.csv``, or a partition
directory such as ``file_id=17`` whose part files are concatenated in name order. Two deliveries with the same
file id fail the job, because one could be either a part or a duplicate of the other.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    when,
)

from cardlake.operators.joins import lookup_join
from cardlake.sources.scratch import materialize

PARTITION_FILE_PATTERN = r"(/file_id=(-?[0-9]+))/[^/]+$"
NUMBERED_FILE_PATTERN = r"([0-9]+)(\.[A-Za-z][A-Za-z0-9]*)+$"


def extract_file_id(path: Column) -> Column:
    """Extract the delivery's file id from a file path, failing the job if the path has none."""
    return coalesce(
        regexp_extract(path, PARTITION_FILE_PATTERN, 2).try_cast("bigint"),
        regexp_extract(path, NUMBERED_FILE_PATTERN, 1).try_cast("bigint"),
        raise_error(concat(lit("a delivery has no file number: "), path)),
    )


def extract_delivery_path(path: Column) -> Column:
    """Return the partition directory of a part file, or the path itself for a single-file delivery."""
    return regexp_replace(path, PARTITION_FILE_PATTERN, "$1")


def require_unique_file_id(min_path: Column, max_path: Column) -> Column:
    """Return ``file_id``, failing the job if the minimum and maximum delivery paths for that id differ."""
    error_message = format_string(
        "the deliveries %s and %s have the same file number", min_path, max_path
    )
    return when(min_path != max_path, raise_error(error_message)).otherwise(
        col("file_id")
    )


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively read all deliveries under ``paths`` into ``file_id``, ``line_no`` and ``line`` columns.

    Large files are read in parallel splits. Lines are numbered within each split and then offset
    by the line count of the preceding splits, which avoids shuffling the lines.
    """
    split_keys = ["path", "split_start"]
    raw_lines = materialize(
        spark.read.option("recursiveFileLookup", True)
        .text(paths)
        .select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    file_window = Window.partitionBy("file_id")
    delivery_path = extract_delivery_path(col("path"))
    file_id = require_unique_file_id(
        F.min(delivery_path).over(file_window), F.max(delivery_path).over(file_window)
    )
    cumulative_lines = F.sum("lines").over(file_window.orderBy(*split_keys))
    split_offsets = (
        raw_lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("file_id", extract_file_id(col("path")))
        .select(
            *split_keys,
            file_id.alias("file_id"),
            (cumulative_lines - col("last_serial")).alias("shift")
        )
    )
    with_offsets = lookup_join(raw_lines, materialize(split_offsets), split_keys)
    return with_offsets.select(
        "file_id", (col("serial") + col("shift")).alias("line_no"), "line"
    )
