"""Transaction volume KPIs by period, segment and card network."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    grouping,
    grouping_id,
    row_number,
    sequence,
    when,
)

from cardlake.analytics.reports import (
    build_volume_aggregates,
    build_volume_rollup_aggregates,
)
from cardlake.functions.columns import total
from cardlake.functions.dates import truncate_to_month
from cardlake.functions.money import cents
from cardlake.operators.joins import lookup_join
from cardlake.operators.percentiles import exact_percentiles
from cardlake.sources.scratch import materialize

KPI_KEYS = ["tx_date", "segment", "card_type"]


def compute_daily_kpis(enriched: DataFrame) -> DataFrame:
    """Compute the transaction count and total amount per day, segment and card network."""
    return enriched.groupBy(*KPI_KEYS).agg(*build_volume_aggregates())


def build_kpi_cube(enriched: DataFrame) -> DataFrame:
    """Build a cube of volume and exact distinct customer counts over month, segment and card network.

    ``rolled_up`` is the grouping id, a bitmask of the rolled-up dimensions: month (4), segment (2), network (1).
    A distinct count in a cube would shuffle every row eight times. Instead, each customer's first pre-aggregated
    row is flagged per month, per network and overall. A customer has only one segment, so the flags are additive.
    """

    def is_first_row(*dims: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy("customer_id", *dims).orderBy("month", "card_type")
            )
            == 1
        )

    flags = {
        "overall": is_first_row(),
        "in_month": is_first_row("month"),
        "in_network": is_first_row("card_type"),
    }
    base_aggregates = (
        enriched.groupBy(
            "customer_id",
            "segment",
            truncate_to_month("tx_date").alias("month"),
            "card_type",
        )
        .agg(*build_volume_aggregates())
        .repartition("customer_id")
        .withColumns(flags)
        .groupBy("month", "segment", "card_type")
        .agg(
            *build_volume_rollup_aggregates(),
            count("*").alias("in_cell"),
            *(count_if(flag).alias(flag) for flag in flags),
        )
    )
    by_month = grouping("month") == 0
    by_network = grouping("card_type") == 0
    customer_count = (
        when(by_month & by_network, F.sum("in_cell"))
        .when(by_month, F.sum("in_month"))
        .when(by_network, F.sum("in_network"))
        .otherwise(F.sum("overall"))
    )
    return (
        base_aggregates.cube("month", "segment", "card_type")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *build_volume_rollup_aggregates(),
            customer_count.alias("customer_count"),
        )
        .select(
            "rolled_up",
            "month",
            "segment",
            "card_type",
            "total_transacciones",
            "monto_total",
            "customer_count",
        )
    )


def compute_daily_network_volume(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute ``tx_count`` and ``day_cents`` per card network and day, omitting days with no transactions."""
    dated_transactions = ledger.dropna(subset=["tx_date"])
    return (
        lookup_join(
            dated_transactions,
            cards.select("card_id", "card_type"),
            ["card_id"],
            like=ledger,
        )
        .groupBy("card_type", "tx_date")
        .agg(count("*").alias("tx_count"), total(cents("amount")).alias("day_cents"))
    )


def compute_rolling_daily_volume(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute daily volume per network, zero-filled over the date range, with trailing 7-day and 30-day sums."""
    daily = materialize(compute_daily_network_volume(ledger, cards))
    date_range = daily.agg(sequence(F.min("tx_date"), F.max("tx_date"))).scalar()
    date_spine = daily.select("card_type").distinct().withColumn("days", date_range)
    gap_filled = (
        daily.unionByName(
            date_spine.select("card_type", explode("days").alias("tx_date")),
            allowMissingColumns=True,
        )
        .groupBy("card_type", "tx_date")
        .agg(total("tx_count").alias("tx_count"), total("day_cents").alias("day_cents"))
    )
    window = Window.partitionBy("card_type").orderBy("tx_date")
    return gap_filled.withColumns(
        {
            f"cents_{num_days}d": F.sum("day_cents").over(
                window.rowsBetween(1 - num_days, 0)
            )
            for num_days in (7, 30)
        }
    )


def compute_segment_amount_percentiles(enriched: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile amounts per segment and card network."""
    fractions = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = exact_percentiles(
        enriched, ["segment", "card_type"], "amount", fractions
    )
    return percentiles.withColumnRenamed("value_count", "amount_count")
