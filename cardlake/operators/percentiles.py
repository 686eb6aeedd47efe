"""Exact percentiles that, unlike ``F.percentile``, do not collect a group's values in one task's memory."""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cardlake.operators.windows import (
    group_sum,
    apply_block_window,
    running_sum,
    with_blocks,
)
from cardlake.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame, keys: list[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with ``value_count`` and a column for each named percentile, ignoring nulls.

    Fraction p is the value at zero-based position ``p * (n - 1)``, interpolated linearly. The input is scanned
    once and aggregated to counts per distinct value, which suits a few groups with many repeated values.
    """
    counts = materialize(
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    return percentiles_from_blocks(
        with_blocks(counts, keys, [value_col]),
        keys,
        [value_col],
        fractions,
        col("_rows"),
    )


def percentiles_from_blocks(
    blocked_df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    fractions: Mapping[str, float],
    weight: Column,
) -> DataFrame:
    """Compute exact percentiles of ``order_cols[0]`` from ``with_blocks`` output, counting each row ``weight`` times."""
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("percentiles are fractions from 0 to 1")
    ranked = apply_block_window(
        blocked_df,
        keys,
        order_cols,
        _end=running_sum(weight),
        value_count=group_sum(weight),
    )
    start = col("_end") - weight
    end = col("_end")
    max_rank = col("value_count") - 1
    is_candidate = reduce(
        or_,
        (
            (max_rank * fraction).between(start - 2, end + 1)
            for fraction in fractions.values()
        ),
    )

    # Doubles are precise enough to prefilter rows. The positions use decimals so that integer positions stay
    # exact; a row contributes if it covers one of the two ranks adjacent to a position.
    positions = {
        name: lit(Decimal(str(fraction))) * max_rank
        for name, fraction in fractions.items()
    }
    aggs = []
    for name in fractions:
        position = col(name)
        adjacent_value = when(
            (start - 1 < position) & (position < end), col(order_cols[0])
        )
        low = F.min(adjacent_value)
        high = F.max(adjacent_value)
        aggs.append(
            (low + (high - low) * F.max((position % 1).cast("double"))).alias(name)
        )
    return (
        ranked.filter(is_candidate)
        .withColumns(positions)
        .groupBy(*keys, "value_count")
        .agg(*aggs)
    )
