"""Compact, mergeable sketches of the ledger and estimates computed from the sketches alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    sequence,
    when,
)

from cardlake.functions.dates import truncate_to_month
from cardlake.operators.sizing import sketch_merge_salt

# KLL quantile sketches of this size have a rank error below 0.003 and take about 25 kB.
QUANTILE_SKETCH_SIZE = 1000
# HyperLogLog with 2**14 registers has a standard error of 0.8% and takes 16 kB.
DISTINCT_SKETCH_BITS = 14


def build_monthly_amount_sketches(ledger: DataFrame) -> DataFrame:
    """Build one KLL quantile sketch of amounts per month, returning ``period`` and ``sketch`` columns."""
    return (
        ledger.dropna(subset=["amount", "tx_date"])
        .select(
            "amount",
            truncate_to_month("tx_date").alias("month"),
            sketch_merge_salt().alias("lane"),
        )
        .groupBy("month", "lane")
        .agg(kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(date_format("month", "yyyy-MM").alias("period"))
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )


def estimate_percentiles(
    sketches: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return estimated percentiles and the exact amount count for each month and overall (period 'all')."""
    merged = (
        sketches.select(explode(array("period", lit("all"))).alias("period"), "sketch")
        .groupBy("period")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percent / 100 for percent in percents])
    )
    return merged.select(
        "period",
        kll_sketch_get_n_double("sketch").alias("amount_count"),
        explode(map_from_arrays(lit(list(percents)), estimates)).alias(
            "percent", "estimate"
        ),
    ).select("period", "percent", "amount_count", "estimate")


def build_daily_card_sketches(ledger: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the cards used per day, returning ``tx_date`` and ``sketch`` columns."""
    return (
        ledger.dropna(subset=["card_id", "tx_date"])
        .withColumn("lane", sketch_merge_salt())
        .groupBy("tx_date", "lane")
        .agg(hll_sketch_agg("card_id", DISTINCT_SKETCH_BITS).alias("sketch"))
        .groupBy("tx_date")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_cards(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate daily and trailing-window distinct card counts for each day that has a sketch."""
    lagged = sketches.withColumn("lag", explode(sequence(lit(0), lit(window_days - 1))))
    return (
        lagged.groupBy(date_add("tx_date", "lag").alias("tx_date"))
        .agg(
            F.max(when(col("lag") == 0, hll_sketch_estimate("sketch"))).alias(
                "cards_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"cards_{window_days}d"),
        )
        .dropna(subset=["cards_day"])
    )
