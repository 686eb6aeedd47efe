"""Card-level activity reports. Exact duplicate ledger rows count as a single transaction."""

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, get, lit, struct, when

from cardlake.functions.dates import truncate_to_month
from cardlake.functions.money import cents
from cardlake.operators.joins import asof_join, lookup_join
from cardlake.operators.ordering import literal_rows, with_range_bucket
from cardlake.operators.percentiles import percentiles_from_blocks
from cardlake.operators.windows import (
    BLOCK,
    apply_block_window,
    position,
    running_sum,
    with_blocks,
)
from cardlake.sources.scratch import materialize

# An amount must exceed its threshold by more than this, so floating-point error cannot create false outliers.
AMOUNT_TOLERANCE = 0.001


def statement_lines(ledger: DataFrame) -> DataFrame:
    """Number each card's transactions by date and id, and add running and month-to-date totals in cents."""
    partition_cols = ["card_id"]
    order_cols = ["tx_date", "tx_id"]
    amounts = ledger.dropna(subset=["card_id", "tx_date"]).select(
        "tx_id", "card_id", "tx_date", coalesce(cents("amount"), lit(0)).alias("cents")
    )
    deduplicated = with_blocks(
        amounts, partition_cols, order_cols, gather=True, merge=lambda df: df.distinct()
    )
    lines = deduplicated.withColumn("month", truncate_to_month("tx_date"))
    totals = {
        "line_no": position(),
        "running_cents": running_sum(col("cents")),
        "month_cents": running_sum(col("cents"), restart=("month",)),
    }
    return apply_block_window(lines, partition_cols, order_cols, **totals).select(
        "tx_id", "card_id", "tx_date", *totals
    )


def find_late_transactions(ledger: DataFrame) -> DataFrame:
    """Return transactions dated before ``ledger_date``, the maximum date among previously posted transactions.

    This high-water mark advances only when a new date is first posted, so at most once per calendar day.
    Looking it up for each row in the short list of high-water marks avoids sorting the ledger.
    """
    postings = ledger.select("tx_id", "tx_date").dropna()
    first_postings = (
        postings.groupBy("tx_date")
        .agg(F.min("tx_id").alias("tx_id"))
        .select(*postings.columns)
    )
    high_water_marks: list[Row] = []
    for posting in sorted(first_postings.collect()):
        if not high_water_marks or posting["tx_date"] > high_water_marks[-1]["tx_date"]:
            high_water_marks.append(posting)

    boundaries = literal_rows(high_water_marks, postings.schema)
    bucketed = with_range_bucket(
        postings, "moves", col("tx_id"), boundaries["tx_id"], len(high_water_marks)
    )
    return (
        bucketed.withColumn("ledger_date", get(boundaries["tx_date"], col("moves") - 1))
        .filter(col("tx_date") < col("ledger_date"))
        .select(
            "tx_id",
            "tx_date",
            "ledger_date",
            datediff("ledger_date", "tx_date").alias("days_late"),
        )
        .distinct()
    )


def find_dormant_cards(
    ledger: DataFrame, cards: DataFrame, as_of: date, idle_days: int = 90
) -> DataFrame:
    """Return active cards that, on ``as_of``, had been idle for at least ``idle_days`` days or never used."""
    last_use = (
        ledger.filter(col("tx_date") <= as_of)
        .groupBy("card_id")
        .agg(F.max("tx_date").alias("last_tx_date"))
    )
    return (
        cards.filter(col("status") == "Active")
        .join(last_use, "card_id", "left")
        .select(
            "card_id",
            "customer_id",
            "last_tx_date",
            datediff(lit(as_of), "last_tx_date").alias("idle_days"),
        )
        .filter(col("idle_days").isNull() | (col("idle_days") >= idle_days))
    )


def double_charges(ledger: DataFrame) -> DataFrame:
    """Find groups of purchases with the same card, date and amount but different transaction ids."""

    def count_charges(df: DataFrame) -> DataFrame:
        charges = df.distinct().groupBy("card_id", BLOCK, "tx_date", "amount")
        return charges.agg(
            count("*").alias("charge_count"),
            F.min("tx_id").alias("first_tx_id"),
            F.max("tx_id").alias("last_tx_id"),
        )

    purchases = ledger.dropna(subset=["card_id", "tx_date"]).filter(col("amount") > 0)
    charge_counts = with_blocks(
        purchases, ["card_id"], ["tx_date", "amount"], gather=True, merge=count_charges
    )
    return charge_counts.filter(col("charge_count") > 1).drop(BLOCK)


def match_refunds(ledger: DataFrame, within_days: int = 60) -> DataFrame:
    """Match each refund (negative amount) to the card's latest purchase of that amount in the lookback window.

    Same-day purchases are eligible, and one purchase can match multiple refunds.
    """
    join_keys = ["card_id", "price"]
    refunds = materialize(
        ledger.filter(col("amount") < 0).distinct().withColumn("price", -col("amount"))
    )
    purchases = ledger.filter(col("amount") > 0).withColumnRenamed("amount", "price")
    candidates = lookup_join(
        purchases, refunds.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    purchase_events = candidates.withColumn("purchase", struct("tx_date", "tx_id"))
    days_since_purchase = datediff("tx_date", "purchase.tx_date")
    return asof_join(refunds, purchase_events, join_keys, "tx_date", "purchase").select(
        "tx_id",
        "card_id",
        "amount",
        "tx_date",
        when(days_since_purchase <= within_days, col("purchase.tx_id")).alias(
            "purchase_tx_id"
        ),
        when(days_since_purchase <= within_days, days_since_purchase).alias(
            "days_between"
        ),
    )


def find_amount_outliers(
    ledger: DataFrame, times_median: float = 10, min_purchases: int = 10
) -> DataFrame:
    """Return purchases above a multiple of the card's exact median, for cards with at least ``min_purchases``."""
    partition_cols = ["card_id"]
    order_cols = ["amount", "tx_id"]
    purchases = ledger.filter(col("card_id").isNotNull() & (col("amount") > 0)).select(
        "tx_id", "card_id", "amount"
    )
    deduplicated = materialize(purchases.distinct())
    purchase_blocks = with_blocks(deduplicated, partition_cols, order_cols)
    medians = percentiles_from_blocks(
        purchase_blocks, partition_cols, order_cols, {"card_median": 0.5}, weight=lit(1)
    )
    return (
        lookup_join(
            deduplicated,
            medians.filter(col("value_count") >= min_purchases),
            partition_cols,
        )
        .filter(col("amount") - times_median * col("card_median") > AMOUNT_TOLERANCE)
        .select("tx_id", "card_id", "amount", "card_median")
    )
