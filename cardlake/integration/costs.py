"""Cost and spend aggregations for processor cards."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    struct,
    try_divide,
)

from cardlake.functions.dates import truncate_to_month
from cardlake.functions.money import compute_tariff_cost
from cardlake.integration.master import CARD_KEY, standardize
from cardlake.operators.joins import lookup_join
from cardlake.quality.cleaning import filter_valid_amount_and_date

PRODUCT_KEY = ["processor", "card_type_raw"]


def build_cost_rollup(priced_cards: DataFrame) -> DataFrame:
    """Roll up row counts and monthly cost by processor, product and status, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a group with null keys.
    """
    dimensions = ["processor", "card_type", "status"]
    pre_aggregated = priced_cards.groupBy(*dimensions).agg(
        count("*").alias("rows"),
        count("monthly_total_cost").alias("priced"),
        F.sum("monthly_total_cost").alias("cost"),
    )
    return (
        pre_aggregated.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("rows").alias("master_rows"),
            F.sum(col("rows") - col("priced")).alias("unpriced_rows"),
            F.sum("cost").alias("total_cost"),
            try_divide(F.sum("cost"), F.sum("priced")).alias("mean_cost"),
        )
        .select(
            "depth",
            *dimensions,
            "master_rows",
            "unpriced_rows",
            "total_cost",
            "mean_cost"
        )
    )


def compute_customer_monthly_cost(
    priced_cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum the monthly cost of each customer's active cards, counting each once per holder at its highest price."""
    return (
        priced_cards.filter((col("status") == "ACTIVE") & col("card_id").isNotNull())
        .groupBy("customer_id", *CARD_KEY)
        .agg(F.max("monthly_total_cost").alias("price"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_cards"),
            count_if(col("price").isNull()).alias("unpriced_cards"),
            F.sum("price").alias("monthly_cost"),
        )
        .join(customers, "customer_id")
        .select(
            "customer_id", "segment", "active_cards", "unpriced_cards", "monthly_cost"
        )
    )


def compute_group_monthly_cost(priced_cards: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum the monthly cost of active cards per group of linked customers, counting shared cards once."""
    return (
        priced_cards.filter(col("status") == "ACTIVE")
        .dropna(subset=["card_id", "customer_id"])
        .groupBy(*CARD_KEY)
        # All holders of a card belong to the same group, so any of their ids works as the join key.
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.max("monthly_total_cost").alias("price"),
        )
        .groupBy("customer_id")
        .agg(count("*").alias("cards"), F.sum("price").alias("cost"))
        .join(groups, "customer_id")
        .groupBy("group_id", "group_size")
        .agg(F.sum("cards").alias("active_cards"), F.sum("cost").alias("monthly_cost"))
    )


def compute_switch_savings(
    cards: DataFrame, codes: DataFrame, tariffs: DataFrame, min_saving: float = 0.005
) -> DataFrame:
    """Return the cards that have a cheaper equivalent product at another processor.

    Both products are priced at their lowest complete tariff. Savings are computed per product, and only
    products saving more than ``min_saving`` are joined to the cards.
    """
    min_costs = tariffs.groupBy(*PRODUCT_KEY).agg(
        F.min(compute_tariff_cost()).alias("cost")
    )
    alternative_costs = min_costs.toDF("other_processor", "other_type", "other_cost")
    equivalents = (
        codes.filter(col("attribute") == "card_type")
        .select(
            "processor",
            col("raw_value").alias("card_type_raw"),
            explode("equivalents").alias("other"),
        )
        .withColumns(
            {
                "other_processor": col("other.processor"),
                "other_type": col("other.raw_value"),
            }
        )
        .filter(col("other_processor") != col("processor"))
    )
    savings = (
        equivalents.join(alternative_costs, ["other_processor", "other_type"])
        .groupBy(*PRODUCT_KEY)
        .agg(F.min("other_cost").alias("other_cost"))
        .join(min_costs.withColumnRenamed("cost", "current_cost"), PRODUCT_KEY)
        .withColumn("saving", col("current_cost") - col("other_cost"))
        .filter(col("saving") > min_saving)
    )
    matched = lookup_join(cards.dropna(subset=["card_id"]), savings, PRODUCT_KEY)
    return matched.select(
        *CARD_KEY, "card_type_raw", "current_cost", "other_cost", "saving"
    ).distinct()


def aggregate_spend_by_product(
    feed: DataFrame, cards: DataFrame, codes: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate the clean feed's monthly volume by processor and standard product.

    To avoid double counting, a card with multiple listings is assigned to the first processor and product
    in alphabetical order, with unmapped products sorted last.
    """
    listing = struct(
        "processor", col("card_type").isNull().alias("unmapped"), "card_type"
    )
    card_products = (
        standardize(cards, codes, ("card_type",))
        .groupBy("card_id")
        .agg(F.min(listing).alias("listing"))
    )
    monthly_card_spend = (
        filter_valid_amount_and_date(feed, as_of)
        .groupBy("card_id", truncate_to_month("tx_date").alias("month"))
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    return (
        monthly_card_spend.join(card_products, "card_id")
        .groupBy("month", "listing.processor", "listing.card_type")
        .agg(
            F.sum("rows").alias("tx_count"),
            count("*").alias("card_count"),
            F.sum("amount").alias("total_amount"),
        )
    )
