"""Purchase amount limits per card network, estimated from the ledger by sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from cardlake.functions.columns import total
from cardlake.operators.joins import lookup_join
from cardlake.operators.sizing import with_accurate_size
from cardlake.sources.scratch import materialize

# Prevents floating-point error from clipping values when all of them are equal.
LOG_TOLERANCE = 1e-9


def compute_sigma_clipped_limits(
    ledger: DataFrame, cards: DataFrame, num_stddevs: float = 3
) -> DataFrame:
    """Return the range and geometric mean of each network's purchases after iterative outlier removal.

    Each iteration permanently drops amounts whose logarithm is more than ``num_stddevs`` standard deviations
    from the mean of the remaining ones. The ledger is read once and aggregated to counts per distinct amount.
    The inliers always form an interval, so the state between iterations is just one row per network.
    """
    if num_stddevs < 1:
        raise ValueError("less than one deviation could drop every amount")
    purchases_df = lookup_join(
        ledger.filter(col("amount") > 0), cards, ["card_id"], like=ledger
    )
    counts_df = purchases_df.groupBy("card_type", "amount").agg(
        count("*").alias("rows")
    )
    # Wrap the join key in a struct so that joins on the network are null-safe.
    counts_df = materialize(
        counts_df.select(struct("card_type").alias("network"), "amount", "rows")
    )

    log_amount = log("amount")
    bounds_df = counts_df.groupBy("network").agg(
        F.min(log_amount).alias("floor"), F.max(log_amount).alias("ceiling")
    )
    state_df = materialize(
        _sigma_clip_step(counts_df, with_accurate_size(bounds_df), num_stddevs)
    )
    while not state_df.filter(~col("settled")).isEmpty():
        state_df = materialize(_sigma_clip_step(counts_df, state_df, num_stddevs))
    return state_df.select(
        "network.card_type",
        "kept_rows",
        "dropped_rows",
        "low_amount",
        "high_amount",
        "typical_amount",
    )


def _sigma_clip_step(
    counts_df: DataFrame, state_df: DataFrame, num_stddevs: float
) -> DataFrame:
    """Compute statistics for the amounts within each network's bounds, and tighten the bounds around the mean."""
    log_amount = log("amount")
    row_count = col("rows")
    is_inlier = log_amount.between(col("floor"), col("ceiling"))
    # Compute moments around the midpoint of the bounds to keep the variance numerically stable.
    midpoint = (col("floor") + col("ceiling")) / 2
    inlier_count = total(row_count, where=is_inlier)
    mean_offset = (
        total(row_count * (log_amount - midpoint), where=is_inlier) / inlier_count
    )
    variance = (
        total(row_count * (log_amount - midpoint) ** 2, where=is_inlier) / inlier_count
        - mean_offset**2
    )
    stats_df = (
        lookup_join(
            counts_df, state_df.select("network", "floor", "ceiling"), ["network"]
        )
        .groupBy("network", "floor", "ceiling")
        .agg(
            inlier_count.alias("kept_rows"),
            total(row_count, where=~is_inlier).alias("dropped_rows"),
            F.min(when(is_inlier, col("amount"))).alias("low_amount"),
            F.max(when(is_inlier, col("amount"))).alias("high_amount"),
            (midpoint + mean_offset).alias("mean"),
            (num_stddevs * sqrt(greatest(variance, lit(0.0))) + LOG_TOLERANCE).alias(
                "reach"
            ),
        )
    )
    mean = col("mean")
    margin = col("reach")
    log_min = log("low_amount")
    log_max = log("high_amount")
    return stats_df.withColumns(
        {
            "typical_amount": exp(mean),
            "floor": greatest(log_min, mean - margin),
            "ceiling": least(log_max, mean + margin),
            "settled": (log_min >= mean - margin) & (log_max <= mean + margin),
        }
    )
