"""Jobs that run the analytics reports against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from cardlake.analytics import (
    card_activity,
    customers,
    enrichment,
    kpis,
    reports,
    sketches,
)
from cardlake.defaults import BUSINESS_DATE
from cardlake.functions.dates import truncate_to_month
from cardlake.operators.joins import lookup_join
from cardlake.operators.ordering import balanced_sort
from cardlake.operators.sampling import stratified_sample
from cardlake.sources.inputs import Inputs
from cardlake.sources.scratch import materialize, resolve_output_folder
from cardlake.sources.tables import store


def preview_transactions(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Preview a few arbitrary transactions without scanning the full ledger."""
    return reports.preview(Inputs(spark, data_dir).ledger, rows)


def filtered_transactions(
    spark: SparkSession,
    data_dir: str,
    where: str = "amount IS NULL OR amount <= 0 OR tx_date IS NULL",
) -> DataFrame:
    """Filter the ledger by a SQL predicate; by default, return non-purchases and rows with no date."""
    return Inputs(spark, data_dir).ledger.filter(where)


def transactions_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full ledger by amount descending, with nulls last."""
    return balanced_sort(
        Inputs(spark, data_dir).ledger, desc_nulls_last("amount"), "tx_id"
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and total amount per calendar month."""
    return (
        Inputs(spark, data_dir)
        .ledger.groupBy(truncate_to_month("tx_date").alias("month"))
        .agg(*reports.build_volume_aggregates())
    )


def customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    return reports.customers_by_segment(Inputs(spark, data_dir).customers)


def volume_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and total amount per card network, largest total first."""
    inputs = Inputs(spark, data_dir)
    return reports.volume_by_card_type(inputs.ledger, inputs.cards)


def blocked_card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holder of each blocked card."""
    inputs = Inputs(spark, data_dir)
    return reports.card_holders(inputs.customers, inputs.cards, "Blocked")


def avg_amount_by_customer(
    spark: SparkSession, data_dir: str, more_than: int = 3
) -> DataFrame:
    """Compute the average amount for each customer name whose transaction count exceeds a threshold."""
    inputs = Inputs(spark, data_dir)
    return reports.mean_amount_by_name(
        inputs.ledger, inputs.cards, inputs.customers, more_than
    )


def amount_percentile(
    spark: SparkSession, data_dir: str, fraction: float = 0.9
) -> DataFrame:
    """Compute an exact percentile of all amounts, used as the threshold for large transactions."""
    return reports.compute_amount_percentile(Inputs(spark, data_dir).ledger, fraction)


def above_percentile(
    spark: SparkSession, data_dir: str, fraction: float = 0.9
) -> DataFrame:
    """List the transactions above an exact percentile of all amounts, largest first."""
    return reports.above_percentile(Inputs(spark, data_dir).ledger, fraction)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions with no matching card."""
    inputs = Inputs(spark, data_dir)
    return reports.orphan_transactions(inputs.ledger, inputs.cards)


def enriched_transactions(
    spark: SparkSession, data_dir: str, where: str = "true"
) -> DataFrame:
    """Join each transaction to its card and customer, producing a denormalized table for reporting tools.

    ``where`` is a SQL predicate on the ledger, such as a date range, and is pushed down to the scan.
    """
    inputs = Inputs(spark, data_dir)
    return enrichment.enrich_transactions(
        inputs.ledger.filter(where), inputs.cards, inputs.customers
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute volume and customer counts for every combination of month, segment and card network."""
    return kpis.build_kpi_cube(_build_enriched_transactions(Inputs(spark, data_dir)))


def rolling_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per card network, with trailing 7-day and 30-day sums."""
    inputs = Inputs(spark, data_dir)
    return kpis.compute_rolling_daily_volume(inputs.ledger, inputs.cards)


def segment_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount percentiles per segment and card network."""
    return kpis.compute_segment_amount_percentiles(
        _build_enriched_transactions(Inputs(spark, data_dir))
    )


def top_customers_by_segment(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top customers by net spend for each segment and month."""
    inputs = Inputs(spark, data_dir)
    return customers.rank_top_customers(
        _build_enriched_transactions(inputs), inputs.customers, count
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile row per customer with card counts and recency, frequency and spend metrics."""
    inputs = Inputs(spark, data_dir)
    return customers.build_customer_profiles(
        inputs.ledger, inputs.cards, inputs.customers, inputs.processor_cards
    )


def registration_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retention as the share of each registration cohort with a purchase in each month."""
    purchases = enriched_transactions(
        spark, data_dir, where="amount > 0 AND tx_date IS NOT NULL"
    )
    return customers.compute_cohort_activity(
        purchases, Inputs(spark, data_dir).customers
    )


def card_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each card's statement lines, with running and month-to-date totals."""
    return card_activity.statement_lines(Inputs(spark, data_dir).ledger)


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late-arriving transactions, which indicate the lookback window needed for refreshes."""
    return card_activity.find_late_transactions(Inputs(spark, data_dir).ledger)


def dormant_active_cards(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE, idle_days: int = 90
) -> DataFrame:
    """List the cards with an active status but no recent transactions."""
    inputs = Inputs(spark, data_dir)
    return card_activity.find_dormant_cards(
        inputs.ledger, inputs.cards, as_of, idle_days
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that may have been charged twice under different transaction ids."""
    return card_activity.double_charges(Inputs(spark, data_dir).ledger)


def refund_matching(
    spark: SparkSession, data_dir: str, within_days: int = 60
) -> DataFrame:
    """Match each refund to the purchase it reverses, keeping unmatched refunds in the result."""
    return card_activity.match_refunds(Inputs(spark, data_dir).ledger, within_days)


def card_amount_outliers(
    spark: SparkSession,
    data_dir: str,
    times_median: float = 10,
    min_purchases: int = 10,
) -> DataFrame:
    """Find purchases that exceed a multiple of their card's median purchase amount."""
    return card_activity.find_amount_outliers(
        Inputs(spark, data_dir).ledger, times_median, min_purchases
    )


def approx_amount_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a quantile sketch per month and estimate monthly and overall percentiles from them."""
    monthly = sketches.build_monthly_amount_sketches(Inputs(spark, data_dir).ledger)
    return sketches.estimate_percentiles(
        store(monthly, f"{resolve_output_folder(spark, output_dir)}/amount_sketches")
    )


def approx_active_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per day and estimate daily and 30-day active cards from them."""
    daily = sketches.build_daily_card_sketches(Inputs(spark, data_dir).ledger)
    return sketches.estimate_active_cards(
        store(daily, f"{resolve_output_folder(spark, output_dir)}/card_sketches")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Draw a reproducible audit sample of transactions, proportionally stratified by segment and card network."""
    inputs = Inputs(spark, data_dir)
    card_holders = enrichment.held_cards(inputs.cards, inputs.customers)
    population = lookup_join(
        inputs.ledger.distinct(), card_holders, ["card_id"], like=inputs.ledger
    )
    population = materialize(
        population.select("tx_id", "segment", "card_type", "amount", "tx_date")
    )
    return stratified_sample(
        population, ["segment", "card_type"], "tx_id", fraction, seed
    )


def _build_enriched_transactions(inputs: Inputs) -> DataFrame:
    return enrichment.enrich_transactions(inputs.ledger, inputs.cards, inputs.customers)
