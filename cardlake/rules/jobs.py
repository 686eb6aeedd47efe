"""Business rule jobs that run against a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardlake.defaults import BUSINESS_DATE, EXTRACT_DATE
from cardlake.integration.master import CARD_KEY, price_cards, standardize
from cardlake.rules import benefits, products
from cardlake.sources.card_feeds import conform_feed
from cardlake.sources.inputs import Inputs

FIRST_BILLED_DAY = EXTRACT_DATE + timedelta(days=1)


def migrate_gold(spark: SparkSession, data_dir: str, target: str = "GOLD") -> DataFrame:
    """Migrate processor A's gold cards to the standard gold product, leaving blocked cards unchanged."""
    migrated_cards = products.migrate_gold(
        _read_standardized_extract(Inputs(spark, data_dir), "A"), target
    )
    return migrated_cards.select(
        "card_id", "card_type_raw", "status_raw", "card_type", "migrated"
    )


def legacy_silver(
    spark: SparkSession, data_dir: str, issued_before: date = products.LEGACY_CUTOFF
) -> DataFrame:
    """Classify processor B's silver cards issued before the cutoff date as a legacy product."""
    classified_cards = products.legacy_silver(
        _read_standardized_extract(Inputs(spark, data_dir), "B"), issued_before
    )
    return classified_cards.select(
        "card_id", "card_type_raw", "issue_date", "card_type"
    )


def reclassified_cards(
    spark: SparkSession, data_dir: str, gold_target: str = "GOLD"
) -> DataFrame:
    """Return each processor card's product before and after applying the gold and silver rules."""
    inputs = Inputs(spark, data_dir)
    standardized_cards = standardize(
        inputs.processor_cards, inputs.codes, ("card_type",)
    ).withColumn("was", col("card_type"))
    classified_cards = products.legacy_silver(
        products.migrate_gold(standardized_cards, gold_target)
    )
    return classified_cards.select(
        *CARD_KEY, col("was").alias("standard_type"), "card_type"
    )


def apply_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify processor cards using the rule table, so that new rules need no code changes."""
    inputs = Inputs(spark, data_dir)
    classified_cards = products.apply_rules(
        inputs.processor_cards, inputs.product_rules
    )
    return classified_cards.select(*CARD_KEY, "card_type_raw", "rule_id", "target_type")


def product_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that match no cards, are shadowed by earlier rules, lack issue dates or name an unknown product."""
    inputs = Inputs(spark, data_dir)
    return products.audit_rules(
        inputs.processor_cards, inputs.product_rules, inputs.codes
    )


def high_usage_bronze(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUSINESS_DATE,
    more_than: int = benefits.HIGH_USAGE_THRESHOLD,
) -> DataFrame:
    """Return the months in which a bronze card's transaction count qualifies it for the reduced commission."""
    inputs = Inputs(spark, data_dir)
    return benefits.high_usage_bronze(
        benefits.monthly_usage(inputs.feed, as_of), inputs.processor_cards, more_than
    )


def premium_customers(
    spark: SparkSession, data_dir: str, at_least: int = 2
) -> DataFrame:
    """Return Gold customers with enough active cards to qualify for the premium benefit."""
    inputs = Inputs(spark, data_dir)
    return benefits.premium_customers(inputs.customers, inputs.cards, at_least)


def reduced_commission_billing(
    spark: SparkSession,
    data_dir: str,
    billed_from: date = FIRST_BILLED_DAY,
    as_of: date = BUSINESS_DATE,
    discount: float = 0.5,
) -> DataFrame:
    """Compute monthly bills for open processor cards, with a reduced commission for high-usage bronze cards.

    Eligible cards use their product's benefit terms, falling back to ``discount`` off the commission (default 50%).
    """
    inputs = Inputs(spark, data_dir)
    priced_cards = price_cards(inputs.processor_cards, inputs.codes, inputs.tariffs)
    usage = benefits.monthly_usage(inputs.feed, as_of)
    return benefits.compute_monthly_bills(
        priced_cards, usage, inputs.benefit_terms, (billed_from, as_of), discount
    )


def premium_benefit_pricing(
    spark: SparkSession,
    data_dir: str,
    commission_discount: float = 1.0,
    rate_discount: float = 0.0,
) -> DataFrame:
    """Reprice premium customers' processor cards using the benefit terms; the default fallback waives commission."""
    inputs = Inputs(spark, data_dir)
    priced_cards = price_cards(inputs.processor_cards, inputs.codes, inputs.tariffs)
    eligible_customers = benefits.premium_customers(inputs.customers, inputs.cards)
    return benefits.compute_premium_prices(
        priced_cards,
        eligible_customers,
        inputs.benefit_terms,
        commission_discount,
        rate_discount,
    )


def _read_standardized_extract(inputs: Inputs, processor: str) -> DataFrame:
    return standardize(
        conform_feed(inputs.card_feed(processor), processor),
        inputs.codes,
        ("card_type",),
    )
