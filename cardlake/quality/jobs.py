"""Data quality check and diagnostic jobs that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardlake.defaults import BUSINESS_DATE
from cardlake.functions.columns import nan_as_null
from cardlake.functions.dates import parse_date
from cardlake.quality import (
    amount_limits,
    card_ids,
    checks,
    cleaning,
    diagnostics,
    duplicates,
    profiling,
    report,
)
from cardlake.quality.repair import repair_rows
from cardlake.schemas import FEED_SCHEMA
from cardlake.sources.inputs import Inputs
from cardlake.sources.scratch import materialize, resolve_output_folder
from cardlake.sources.tables import store
from cardlake.sources.text_files import write_csv, write_json


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feed column, omitting columns that have none."""
    return checks.null_profile(Inputs(spark, data_dir).feed)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows that are exact duplicates of another row."""
    return checks.count_duplicates(Inputs(spark, data_dir).feed, "duplicados")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows that duplicate another row's transaction ID."""
    return checks.count_duplicates(
        Inputs(spark, data_dir).feed, "duplicados_tx_id", ["tx_id"]
    )


def future_dates(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return feed rows dated after the business date."""
    return _read_feed(spark, data_dir).filter(checks.is_future(as_of))


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with a negative amount."""
    return _read_feed(spark, data_dir).filter(checks.is_negative())


def unknown_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose card ID is null or not found in any processor extract."""
    inputs = Inputs(spark, data_dir)
    return cleaning.filter_unknown_cards(nan_as_null(inputs.feed), inputs.known_cards)


def undocumented_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of undocumented feed columns to show how much data dropping them would lose."""
    feed = Inputs(spark, data_dir).feed
    if not checks.undocumented_columns(feed):
        return checks.profile_completeness(feed).limit(0)
    return checks.profile_completeness(feed.drop(*FEED_SCHEMA.names))


def export_check_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Write only the check counts as JSON, for monitoring that does not need the ID lists."""
    inputs = Inputs(spark, data_dir)
    counts = checks.check_counts(inputs.feed, inputs.known_cards, as_of)
    return write_json(
        counts, f"{resolve_output_folder(spark, output_dir)}/check_counts"
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Write the feed's full data quality report as JSON, including all offending IDs."""
    inputs = Inputs(spark, data_dir)
    entries = report.build_report_entries(inputs.feed, inputs.known_cards, as_of)
    return report.write_report(
        entries, f"{resolve_output_folder(spark, output_dir)}/quality_report"
    )


def parse_feed_dates(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Return the raw and parsed date of each feed row; values that do not match the pattern parse to null."""
    parsed_date = parse_date(col("tx_date"), pattern)
    return Inputs(spark, data_dir).feed.select(
        "tx_id", "tx_date", parsed_date.alias("parsed_date")
    )


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with a non-null card ID, amount and date, without validating the values."""
    return _read_feed(spark, data_dir).dropna(subset=["card_id", "amount", "tx_date"])


def documented_columns_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the feed's undocumented columns, whose free text should not be passed downstream."""
    feed = _read_feed(spark, data_dir)
    return feed.drop(*checks.undocumented_columns(feed))


def keep_known_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose card ID appears in a processor extract."""
    inputs = Inputs(spark, data_dir)
    return cleaning.keep_known_cards(nan_as_null(inputs.feed), inputs.known_cards)


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Write feed rows with a known card, a positive amount and a valid date on or before ``as_of`` as CSV."""
    inputs = Inputs(spark, data_dir)
    clean_df = cleaning.filter_clean_rows(inputs.feed, inputs.known_cards, as_of)
    return write_csv(
        clean_df, f"{resolve_output_folder(spark, output_dir)}/clean_transactions"
    )


def cleaning_yield(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Count the feed rows that cleaning would retain, without writing any output."""
    inputs = Inputs(spark, data_dir)
    return cleaning.cleaning_yield(
        inputs.feed, cleaning.filter_clean_rows(inputs.feed, inputs.known_cards, as_of)
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Count the feed rows removed and remaining at each cleaning step."""
    inputs = Inputs(spark, data_dir)
    return cleaning.cleaning_funnel(inputs.feed, inputs.known_cards, as_of)


def quarantine_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Write rejected rows with all their rejection reasons so that the data provider can correct them."""
    inputs = Inputs(spark, data_dir)
    rejected_df = cleaning.rejected_rows(inputs.feed, inputs.known_cards, as_of)
    return store(
        rejected_df, f"{resolve_output_folder(spark, output_dir)}/rejected_rows"
    )


def repairable_rows(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Repair and return rows that were rejected only because of card ID or date formatting."""
    inputs = Inputs(spark, data_dir)
    rejected_df = materialize(
        cleaning.rejected_rows(
            inputs.feed.select(*FEED_SCHEMA.names), inputs.known_cards, as_of
        )
    )
    return repair_rows(rejected_df, inputs.known_cards, as_of)


def duplicate_tx_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction IDs, indicating whether their rows are identical or conflicting."""
    return duplicates.find_duplicate_ids(Inputs(spark, data_dir).feed)


def deduplicate_clean_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Write clean rows deduplicated by transaction ID; quarantine rows with a null ID or conflicting duplicates."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    clean_df = materialize(
        cleaning.filter_clean_rows(inputs.feed, inputs.known_cards, as_of)
    )
    deduplicated_df = store(
        duplicates.deduplicate_consistent_rows(clean_df),
        f"{folder}/unique_transactions",
    )
    store(
        duplicates.find_unresolved_rows(clean_df, deduplicated_df),
        f"{folder}/disputed_transactions",
    )
    return deduplicated_df


def malformed_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable dates by format; cleaning drops them, but the quality report does not cover them."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.malformed_date_shapes(inputs.feed, inputs.known_cards)


def daily_quality_trend(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute the daily rejection rate and flag days when it exceeds twice the baseline."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.daily_reject_trend(inputs.feed, inputs.known_cards, as_of)


def unknown_card_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unknown card ID with its row count and likely cause."""
    inputs = Inputs(spark, data_dir)
    return card_ids.explain_unknown_ids(inputs.feed, inputs.known_cards, inputs.notices)


def unknown_card_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest known card IDs as typo corrections for each unknown ID."""
    inputs = Inputs(spark, data_dir)
    return card_ids.suggest_known_ids(inputs.feed, inputs.known_cards)


def frequent_feed_cards(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the feed's most frequent card IDs, particularly placeholders, using bounded memory."""
    inputs = Inputs(spark, data_dir)
    return card_ids.find_frequent_ids(inputs.feed, inputs.known_cards, min_share)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, distinct count and top value frequency for every source table column."""
    inputs = Inputs(spark, data_dir)
    issuer_tables = {
        "customers": inputs.customers,
        "cards": inputs.cards,
        "card_transactions": inputs.ledger,
    }
    return profiling.profile_columns(
        {
            **issuer_tables,
            **_get_processor_extracts(inputs),
            "transactions_anomalies": inputs.feed,
        }
    )


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and dangling foreign keys for each relationship between the source tables."""
    inputs = Inputs(spark, data_dir)
    customer_ids = inputs.customers.select("customer_id")
    return profiling.audit_foreign_keys(
        {
            "card_transactions": (inputs.ledger, inputs.cards.select("card_id")),
            "cards": (inputs.cards, customer_ids),
            **{
                name: (extract, customer_ids)
                for name, extract in _get_processor_extracts(inputs).items()
            },
            "transactions_anomalies": (inputs.feed, inputs.known_cards),
        }
    )


def clipped_amount_limits(
    spark: SparkSession, data_dir: str, deviations: float = 3
) -> DataFrame:
    """Compute sigma-clipped purchase amount bounds per card network, for use as data quality thresholds."""
    inputs = Inputs(spark, data_dir)
    return amount_limits.compute_sigma_clipped_limits(
        inputs.ledger, inputs.cards, deviations
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_as_null(Inputs(spark, data_dir).feed)


def _get_processor_extracts(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        f"cards_processor_{processor.lower()}": feed
        for processor, feed in inputs.card_feeds.items()
    }
