"""Customer-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, count_if, desc

from cardlake.functions.dates import truncate_to_month
from cardlake.functions.money import cents
from cardlake.operators.windows import top_n_per_group


def rank_top_customers(
    enriched: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by net spend for each month and segment, breaking ties by lowest customer id."""
    spend = (
        enriched.groupBy(
            truncate_to_month("tx_date").alias("month"), "segment", "customer_id"
        )
        .agg(F.sum(cents("amount")).alias("net_cents"))
        .dropna(subset=["month", "net_cents"])
    )
    ranked = top_n_per_group(
        spend,
        ["month", "segment"],
        [desc("net_cents"), asc("customer_id")],
        top_n,
        "place",
    )
    with_names = ranked.join(
        customers.select("customer_id", "full_name"), "customer_id"
    )
    return with_names.select(
        "month", "segment", "place", "customer_id", "full_name", "net_cents"
    )


def build_customer_profiles(
    ledger: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    processor_cards: DataFrame,
) -> DataFrame:
    """Build one row per customer with issuer and processor card counts and recency, frequency and spend metrics."""
    card_metrics = ledger.groupBy("card_id").agg(
        count("*").alias("tx_count"),
        F.sum(cents("amount")).alias("net_cents"),
        F.min("tx_date").alias("first_tx_date"),
        F.max("tx_date").alias("last_tx_date"),
    )
    issuer_metrics = (
        cards.join(card_metrics, "card_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("card_count"),
            count_if(col("status") == "Active").alias("active_cards"),
            count_if(col("status") == "Blocked").alias("blocked_cards"),
            F.sum("tx_count").alias("tx_count"),
            F.sum("net_cents").alias("net_cents"),
            F.min("first_tx_date").alias("first_tx_date"),
            F.max("last_tx_date").alias("last_tx_date"),
        )
    )
    processor_metrics = processor_cards.groupBy("customer_id").agg(
        count_distinct("card_id").alias("processor_cards")
    )
    metric_cols = [
        "card_count",
        "active_cards",
        "blocked_cards",
        "processor_cards",
        "tx_count",
        "net_cents",
    ]
    return (
        customers.join(issuer_metrics, "customer_id", "left")
        .join(processor_metrics, "customer_id", "left")
        .fillna(0, subset=metric_cols)
        .select("customer_id", "segment", *metric_cols, "first_tx_date", "last_tx_date")
    )


def compute_cohort_activity(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each registration cohort with a purchase in each month, from its cohort month onward."""
    cohort_month = truncate_to_month("register_date").alias("cohort_month")
    cohort_sizes = customers.groupBy(cohort_month).agg(count("*").alias("cohort_size"))
    active_counts = (
        enriched.filter(col("amount") > 0)
        .select(
            "customer_id",
            cohort_month,
            truncate_to_month("tx_date").alias("activity_month"),
        )
        .filter(col("activity_month") >= col("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(count_distinct("customer_id").alias("active_customers"))
    )
    active_share = col("active_customers") / col("cohort_size")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        "cohort_size",
        "active_customers",
        active_share.alias("active_share"),
    )
