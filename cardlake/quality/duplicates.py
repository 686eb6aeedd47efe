"""Detect and resolve duplicate transaction ids, distinguishing exact duplicates from conflicting records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, when

from cardlake.functions.columns import named, nan_as_null
from cardlake.operators.joins import lookup_join, filter_duplicate_keys


def find_duplicate_ids(feed: DataFrame) -> DataFrame:
    """Return each duplicated tx_id with its row count, distinct version count and differing columns."""

    def has_conflict(column: Column) -> Column:
        return (F.min(column) != F.max(column)) | count(column).between(
            1, count("*") - 1
        )

    differing_cols = [
        when(has_conflict(named(name)), name)
        for name in feed.columns
        if name != "tx_id"
    ]
    candidates_df = filter_duplicate_keys(feed, "tx_id").unionByName(
        feed.filter(col("tx_id").isNull())
    )
    return (
        nan_as_null(candidates_df)
        .groupBy(*map(named, feed.columns))
        .agg(count("*").alias("_copies"))
        .groupBy("tx_id")
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("version_count"),
            when(count("*") > 1, concat_ws(",", *differing_cols)).alias(
                "differing_columns"
            ),
        )
        .filter(col("row_count") > 1)
    )


def deduplicate_consistent_rows(clean_df: DataFrame) -> DataFrame:
    """Deduplicate clean rows by tx_id, dropping null ids and ids with conflicting rows."""
    payload = struct("card_id", "amount", "tx_date")
    return (
        clean_df.dropna(subset=["tx_id"])
        .groupBy("tx_id")
        .agg(F.min(payload).alias("least"), F.max(payload).alias("greatest"))
        .filter(col("least") == col("greatest"))
        .select("tx_id", "least.*")
    )


def find_unresolved_rows(clean_df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the clean rows that ``deduplicate_consistent_rows`` could not resolve, each with a ``reason``."""
    reason = when(col("tx_id").isNull(), "missing_tx_id").otherwise("conflicting_tx_id")
    return lookup_join(
        clean_df, deduplicated_df.select("tx_id"), ["tx_id"], "left_anti"
    ).withColumn("reason", reason)
