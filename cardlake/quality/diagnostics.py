"""Diagnostics for rejected feed rows: malformed date formats and spikes in the daily rejection rate."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from cardlake.functions.columns import is_true
from cardlake.functions.text import to_format_mask
from cardlake.quality.cleaning import (
    CARD_KNOWN_COLUMN,
    parse_feed_date,
    flag_known_cards,
    has_positive_amount,
    typed_columns,
)


def malformed_date_shapes(feed: DataFrame, known_cards: DataFrame) -> DataFrame:
    """Profile malformed dates by format mask; ``lost_rows`` counts rows rejected only because of their date."""
    malformed_df = feed.filter(col("tx_date").isNotNull() & parse_feed_date().isNull())
    return (
        flag_known_cards(malformed_df, known_cards, like=feed)
        .groupBy("tx_date")
        .agg(
            count("*").alias("rows"),
            count_if(col(CARD_KNOWN_COLUMN) & has_positive_amount()).alias("lost"),
        )
        .groupBy(to_format_mask(col("tx_date")).alias("shape"))
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("distinct_values"),
            F.min("tx_date").alias("example"),
            F.sum("lost").alias("lost_rows"),
        )
    )


def daily_reject_trend(
    feed: DataFrame,
    known_cards: DataFrame,
    as_of: date,
    baseline_days: int = 28,
    incident_factor: int = 2,
) -> DataFrame:
    """Return daily rejection rates to ``as_of``, flagging any above ``incident_factor`` times the trailing baseline."""
    valid_dates_df = feed.select(*typed_columns()).filter(col("tx_date") <= as_of)
    daily_df = (
        flag_known_cards(valid_dates_df, known_cards, like=feed)
        .groupBy("tx_date")
        .agg(
            count("*").alias("rows"),
            count_if(~(col(CARD_KNOWN_COLUMN) & has_positive_amount())).alias("bad"),
        )
    )
    # Explode each day's counts to the day itself (lag 0) and to every day whose baseline includes it.
    is_current_day = col("lag") == 0
    trend_df = (
        daily_df.withColumn("lag", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("tx_date", "lag").alias("tx_date"))
        .agg(
            F.sum(when(is_current_day, col("rows"))).alias("row_count"),
            F.sum(when(is_current_day, col("bad"))).alias("rejected"),
            F.sum(when(~is_current_day, col("rows"))).alias("earlier_rows"),
            F.sum(when(~is_current_day, col("bad"))).alias("earlier_rejected"),
        )
        .dropna(subset=["row_count"])
    )
    row_count = col("row_count")
    rejected = col("rejected")
    baseline_rows = col("earlier_rows")
    baseline_rejected = col("earlier_rejected")
    # Compare the rates by cross-multiplying, using decimals because the products can overflow 64 bits.
    is_spike = (
        rejected.cast("decimal(18)") * baseline_rows
        > row_count.cast("decimal(18)") * baseline_rejected * incident_factor
    )
    return trend_df.select(
        "tx_date",
        row_count,
        rejected,
        (rejected / row_count).alias("reject_rate"),
        (baseline_rejected / baseline_rows).alias("baseline_rate"),
        is_true(is_spike).alias("incident"),
    )
