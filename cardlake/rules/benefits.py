"""Eligibility, pricing and billing for the reduced commission and premium benefits.

The benefit terms define prices per product. If several offers apply, the lowest price is used, capped at the
tariff price. Products without an offer fall back to default discounts passed as parameters.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from cardlake.functions.columns import is_true
from cardlake.functions.dates import truncate_to_month
from cardlake.functions.money import monthly_cost
from cardlake.integration.master import CARD_KEY
from cardlake.operators.joins import lookup_join
from cardlake.operators.merge import latest_per_key
from cardlake.quality.cleaning import filter_valid_amount_and_date

HIGH_USAGE_THRESHOLD = 20
PRICE_COLUMNS = ["interest_rate", "commission", "insurance_fee"]
PRODUCT_KEYS = ["processor", "card_type_raw"]
COST_ASC_ORDER = ["monthly_total_cost", *PRICE_COLUMNS, "card_type", "card_type_raw"]


def is_bronze() -> Column:
    """Check whether the raw card type is its processor's bronze code, such as BRONZE_A for processor A."""
    return col("card_type_raw") == concat(lit("BRONZE_"), col("processor"))


def bronze_card_ids(cards: DataFrame) -> DataFrame:
    """Return the distinct card IDs that any processor classifies as bronze."""
    return cards.filter(is_bronze()).select("card_id").distinct()


def monthly_usage(feed: DataFrame, as_of: date) -> DataFrame:
    """Count transactions with a valid amount and date per card ID and month as ``tx_mes``.

    Card IDs are not checked against the known cards. Supports streaming DataFrames.
    """
    group_keys = ["card_id", truncate_to_month("tx_date").alias("month")]
    return (
        filter_valid_amount_and_date(feed, as_of)
        .groupBy(*group_keys)
        .agg(count("*").alias("tx_mes"))
    )


def high_usage_bronze(
    usage: DataFrame, cards: DataFrame, usage_threshold: int = HIGH_USAGE_THRESHOLD
) -> DataFrame:
    """Filter ``monthly_usage`` rows to bronze cards with more than ``usage_threshold`` transactions."""
    return usage.filter(col("tx_mes") > usage_threshold).join(
        bronze_card_ids(cards), "card_id", "left_semi"
    )


def premium_customers(
    customers: DataFrame, cards: DataFrame, min_active_cards: int = 2
) -> DataFrame:
    """Return Gold customers with at least ``min_active_cards`` active issuer cards."""
    active_cards = cards.filter(col("status") == "Active")
    eligible_cardholders = (
        active_cards.groupBy("customer_id")
        .count()
        .filter(col("count") >= min_active_cards)
    )
    gold_customers = customers.filter(col("segment") == "Gold")
    return gold_customers.join(eligible_cardholders, "customer_id", "left_semi").select(
        "customer_id", "full_name"
    )


def compute_monthly_bills(
    priced_cards: DataFrame,
    usage: DataFrame,
    terms: DataFrame,
    period: tuple[date, date],
    discount: float,
    usage_threshold: int = HIGH_USAGE_THRESHOLD,
) -> DataFrame:
    """Compute one bill per processor card for each month that overlaps the billing period.

    Cards are billed regardless of usage, but not before their issue month. A card is skipped if all of its records
    are CLOSED. A card with duplicate master records is billed once, at its highest price. In months with more than
    ``usage_threshold`` transactions, a bronze card gets its ``high_usage`` terms, falling back to ``discount`` off
    its commission. An incomplete tariff produces a null cost so that the missing data is visible.
    """
    first_month, last_month = (day.replace(day=1) for day in period)
    if first_month > last_month:
        raise ValueError("the billing period ends before it begins")
    issue_month = (
        F.min(truncate_to_month("issue_date"))
        if "issue_date" in priced_cards.columns
        else lit(None)
    )
    accounts = (
        priced_cards.dropna(subset=["card_id"])
        .groupBy(*CARD_KEY)
        .agg(
            F.max(struct(*COST_ASC_ORDER)).alias("tariff"),
            bool_or(is_true(is_bronze())).alias("bronze"),
            bool_and(col("status").eqNullSafe("CLOSED")).alias("closed"),
            greatest(issue_month, lit(first_month)).alias("billed_from"),
        )
        .filter(~col("closed") & (col("billed_from") <= last_month))
        .select(*CARD_KEY, "bronze", "billed_from", "tariff.*")
    )
    usage_map = map_from_entries(collect_list(struct("month", "tx_mes")))
    usage_by_card = (
        usage.filter(col("month").between(first_month, last_month))
        .groupBy("card_id")
        .agg(usage_map.alias("uses"))
    )

    tx_count = coalesce(try_element_at("uses", "month"), lit(0))
    is_eligible = col("bronze") & (tx_count > usage_threshold)
    billed_prices = {
        price: when(is_eligible, col(f"benefit_{price}")).otherwise(col(price))
        for price in PRICE_COLUMNS
    }
    return (
        with_benefit_prices(accounts, terms, "high_usage", commission=discount)
        .join(usage_by_card, "card_id", "left")
        .withColumn(
            "month",
            explode(sequence("billed_from", lit(last_month), expr("INTERVAL 1 MONTH"))),
        )
        .select(
            *CARD_KEY,
            "month",
            "card_type",
            tx_count.alias("tx_count"),
            is_eligible.alias("reduced"),
            col("commission").alias("list_commission"),
            billed_prices["commission"].alias("billed_commission"),
            col("monthly_total_cost").alias("list_cost"),
            monthly_cost(**billed_prices).alias("billed_cost"),
        )
    )


def compute_premium_prices(
    priced_cards: DataFrame,
    eligible_customers: DataFrame,
    terms: DataFrame,
    commission_discount: float,
    rate_discount: float,
) -> DataFrame:
    """Compute the list and premium price of each processor card held by a premium customer.

    Each card gets its ``premium`` terms, falling back to the commission and interest rate discounts. Master records
    are deduplicated per customer and card, keeping the highest list price.
    """
    premium_cards = lookup_join(
        priced_cards.dropna(subset=["card_id"]),
        eligible_customers.select("customer_id"),
        ["customer_id"],
        "left_semi",
    )
    dedup_keys = ["customer_id", *CARD_KEY]
    order_cols = [*COST_ASC_ORDER, "status"]
    highest_priced_cards = latest_per_key(
        premium_cards.select(*dedup_keys, *order_cols), dedup_keys, order_cols
    )
    premium_cost = monthly_cost(*(col(f"benefit_{price}") for price in PRICE_COLUMNS))
    discounts = {"commission": commission_discount, "interest_rate": rate_discount}
    return with_benefit_prices(
        highest_priced_cards, terms, "premium", **discounts
    ).select(
        *dedup_keys,
        "card_type",
        "status",
        col("monthly_total_cost").alias("list_cost"),
        premium_cost.alias("premium_cost"),
        (col("monthly_total_cost") - premium_cost).alias("saving"),
    )


def with_benefit_prices(
    cards: DataFrame, terms: DataFrame, benefit: str, **discounts: float
) -> DataFrame:
    """Add ``benefit_<price>`` for each price column; ``discounts`` are fallback rates for products with no offer."""
    offers = (
        terms.filter(col("benefit") == benefit)
        .dropna(how="all", subset=PRICE_COLUMNS)
        .groupBy(*PRODUCT_KEYS)
        .agg(
            struct(*(F.min(price).alias(price) for price in PRICE_COLUMNS)).alias(
                "offer"
            )
        )
    )

    def get_benefit_price(price: str) -> Column:
        has_offer = col("offer").isNotNull() & col(price).isNotNull()
        fallback_price = _apply_discount(col(price), discounts.get(price, 0))
        return when(has_offer, least(price, f"offer.{price}")).otherwise(fallback_price)

    joined_df = lookup_join(cards, offers, PRODUCT_KEYS, "left")
    return joined_df.withColumns(
        {f"benefit_{price}": get_benefit_price(price) for price in PRICE_COLUMNS}
    ).drop("offer")


def _apply_discount(price: Column, discount: float) -> Column:
    if not 0 <= discount <= 1:
        raise ValueError("a discount is a share from 0 to 1")
    return price * (1 - discount)
