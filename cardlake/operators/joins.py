"""Joins for large, skewed tables."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from cardlake.operators.sizing import (
    fits_broadcast,
    find_hot_keys,
    key_hash,
    get_skew_split_count,
)

SALT_COLUMN = "_salt"
STREAM_SALT_BUCKETS = 16


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table that has few rows per join key.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise the facts are sampled to find hot keys,
    including null. Their rows are salted across many tasks, and only their lookup rows are replicated.

    ``how`` is inner, left, left_semi or left_anti. ``like`` is a DataFrame with the same key distribution that
    is cheaper to sample than the facts, such as the table they were filtered from. Filter the facts first:
    Spark does not push a later filter down past the salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how}")
    if any(dict(facts.dtypes)[key] != dict(lookup.dtypes)[key] for key in keys):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, or they would hash differently"
        )
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)

    sample_source = (facts if like is None else like).select(*keys)
    if how in ("inner", "left_semi"):
        has_key = reduce(and_, (col(key).isNotNull() for key in keys))
        facts, sample_source = facts.filter(has_key), sample_source.filter(has_key)
    hot_key_hashes = [
        row["_key"] for row in find_hot_keys(sample_source, keys).collect()
    ]
    if not hot_key_hashes:
        return facts.join(lookup, keys, how)

    # Salt by source partition ID: it also spreads exact duplicates and is stable across task retries.
    is_hot = key_hash(keys).isin(hot_key_hashes)
    num_splits = get_skew_split_count(facts.sparkSession)
    salted = facts.withColumn(
        SALT_COLUMN, when(is_hot, spark_partition_id() % num_splits).otherwise(0)
    )
    max_salt = when(is_hot, num_splits - 1).otherwise(0)
    replicated = lookup.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def stream_semi_join(
    stream: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Semi-join a stream to a lookup table.

    A stream cannot be sampled for hot keys, so every key is salted unless the lookup can be broadcast.
    """
    if fits_broadcast(lookup):
        return stream.join(broadcast(lookup), key, "left_semi")
    salted = stream.withColumn(
        SALT_COLUMN, pmod(F.hash(spread_by), lit(STREAM_SALT_BUCKETS))
    )
    replicated = lookup.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), lit(STREAM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [key, SALT_COLUMN], "left_semi").drop(SALT_COLUMN)


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null key occurs more than once, so that expensive comparisons can skip the rest."""
    duplicate_keys = (
        df.groupBy(key).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    return lookup_join(df, duplicate_keys, [key], "left_semi")


def asof_join(
    facts: DataFrame, events: DataFrame, keys: list[str], date_col: str, event_col: str
) -> DataFrame:
    """Add the latest ``event_col`` for each fact's key on or before its ``date_col``, or null if there is none.

    Same-day ties resolve to the greatest event value. Null keys and dates never match. Both sides are first
    aggregated to one row per key and date, so the number of dates bounds the size of each window partition.
    """
    join_keys = [*keys, date_col]
    fact_keys = facts.select(*join_keys, lit(True).alias("_asked"))
    timeline = (
        events.select(*join_keys, event_col)
        .unionByName(fact_keys, allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max(event_col).alias(event_col), F.max("_asked").alias("_asked"))
    )
    latest_event = last(event_col, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(date_col)
    )
    asof_events = (
        timeline.withColumn(event_col, latest_event)
        .filter("_asked")
        .select(*join_keys, event_col)
    )
    return lookup_join(facts, asof_events, join_keys, "left")
