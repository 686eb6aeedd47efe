"""Jobs that build the card master and its reports from a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardlake.defaults import BUSINESS_DATE, EXTRACT_DATE, LOAD_TIME
from cardlake.functions.dates import build_audit_columns
from cardlake.functions.money import QUOTED_PRINCIPAL, monthly_cost
from cardlake.integration import audits, changes, costs, links, master
from cardlake.operators.merge import split_into_loads
from cardlake.quality.cleaning import filter_clean_rows
from cardlake.sources.card_feeds import conform_feed
from cardlake.sources.conform import require_columns
from cardlake.sources.inputs import Inputs
from cardlake.sources.scratch import materialize, resolve_output_folder
from cardlake.sources.tables import store
from cardlake.sources.text_files import write_csv


def conformed_feed(
    spark: SparkSession, data_dir: str, processor: str = "A"
) -> DataFrame:
    """Return one processor's card extract with standardized column names."""
    return conform_feed(Inputs(spark, data_dir).card_feed(processor), processor)


def unify_processors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all processors' card extracts, keeping duplicates."""
    return Inputs(spark, data_dir).processor_cards


def valid_card_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct card ids across all processors."""
    return Inputs(spark, data_dir).known_cards


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every processor card with its raw and standardized type and status."""
    inputs = Inputs(spark, data_dir)
    return master.standardize(inputs.processor_cards, inputs.codes)


def attach_financial_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every processor card to the tariff for its raw type."""
    inputs = Inputs(spark, data_dir)
    return master.attach_tariffs(inputs.processor_cards, inputs.tariffs)


def monthly_total_cost(
    spark: SparkSession, data_dir: str, principal: float = QUOTED_PRINCIPAL
) -> DataFrame:
    """Compute every processor card's monthly cost for the given principal."""
    cost = monthly_cost(
        col("interest_rate"), col("commission"), col("insurance_fee"), principal
    )
    return attach_financial_rules(spark, data_dir).select(
        *master.CARD_KEY, cost.alias("monthly_total_cost")
    )


def stamped_cards(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Add load date and timestamp audit columns to the raw card extracts."""
    return Inputs(spark, data_dir).processor_cards.withColumns(
        build_audit_columns(loaded_at)
    )


def cards_financial_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Overwrite the master table with all processors' cards and their standard codes, tariffs and monthly costs."""
    inputs = Inputs(spark, data_dir)
    table = master.get_master_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/cards_financial_master"
    )
    table.replace(
        master.financial_master(
            inputs.processor_cards, inputs.codes, inputs.tariffs, loaded_at
        )
    )
    return table.read()


def export_priced_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the priced cards as CSV, for finance tools that cannot read the master table."""
    priced_cards = _build_priced_cards(Inputs(spark, data_dir)).select(
        *master.PRICED_CARDS_SCHEMA.names
    )
    return write_csv(
        priced_cards, f"{resolve_output_folder(spark, output_dir)}/priced_cards"
    )


def master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = True,
    loads: int = 2,
) -> DataFrame:
    """Upsert the change notices into the stored master in batches.

    If ``rebuild`` is set or the table does not exist, initialize it from the full extracts first.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/current_master"
    current_master = changes.CurrentMaster(spark, path, inputs.codes, inputs.tariffs)
    if rebuild or not current_master.exists():
        current_master.load_extracts(inputs.processor_cards)
    for notices in split_into_loads(inputs.notices, "update_id", loads):
        current_master.apply(notices)
    current_master.compact()
    cards = current_master.read()
    return cards.select(
        *master.CARD_KEY,
        "customer_id",
        "card_type",
        "status",
        "monthly_total_cost",
        "update_id",
    )


def master_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUSINESS_DATE,
    extracted_on: date = EXTRACT_DATE,
) -> DataFrame:
    """Build an end-of-day card snapshot for any date from the extract date onward, priced at current tariffs."""
    inputs = Inputs(spark, data_dir)
    cards = changes.get_cards_as_of(
        inputs.processor_cards, inputs.notices, as_of, extracted_on
    )
    return master.price_cards(cards, inputs.codes, inputs.tariffs).select(
        *master.PRICED_CARDS_SCHEMA.names
    )


def master_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards added, removed or changed by notices since the extracts, ignoring no-op updates."""
    inputs = Inputs(spark, data_dir)
    return changes.compute_load_diff(
        inputs.processor_cards, inputs.notices, inputs.codes
    )


def card_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of the processor cards for point-in-time queries."""
    history = changes.build_version_history(Inputs(spark, data_dir).notices)
    return store(
        history, f"{resolve_output_folder(spark, output_dir)}/card_version_history"
    )


def spend_while_blocked(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Find clean transactions that should have been declined because their card was blocked before that day."""
    inputs = Inputs(spark, data_dir)
    ever_blocked_cards = changes.find_ever_blocked_cards(
        inputs.known_cards, inputs.notices, inputs.codes
    )
    clean_transactions = materialize(
        filter_clean_rows(inputs.feed, ever_blocked_cards, as_of)
    )
    return changes.find_spend_while_blocked(
        clean_transactions, inputs.notices, inputs.codes
    )


def master_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the portfolio's monthly cost by processor, product and status, with subtotals."""
    return costs.build_cost_rollup(_build_priced_cards(Inputs(spark, data_dir)))


def customer_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the monthly cost of each customer's active processor cards."""
    inputs = Inputs(spark, data_dir)
    return costs.compute_customer_monthly_cost(
        _build_priced_cards(inputs), inputs.customers
    )


def processor_switch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards that would be cheaper at the other processor, with the potential savings."""
    inputs = Inputs(spark, data_dir)
    return costs.compute_switch_savings(
        inputs.processor_cards, inputs.codes, inputs.tariffs
    )


def clean_spend_by_product(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Aggregate the clean feed's monthly volume by processor and standard product."""
    inputs = Inputs(spark, data_dir)
    return costs.aggregate_spend_by_product(
        inputs.feed, inputs.processor_cards, inputs.codes, as_of
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per raw code to reveal missing or duplicate rows in the manually maintained lookup tables."""
    inputs = Inputs(spark, data_dir)
    return audits.check_lookup_coverage(
        inputs.processor_cards, inputs.codes, inputs.tariffs
    )


def processor_card_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate card ids in the extracts and summarize their conflicting attributes."""
    return audits.find_card_conflicts(Inputs(spark, data_dir).processor_cards)


def processor_overlap_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each segment's customers by which processors serve them."""
    inputs = Inputs(spark, data_dir)
    return audits.compute_processor_overlap(inputs.customers, inputs.processor_cards)


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify households and companies as groups of customers connected by shared cards."""
    return links.find_customer_groups(Inputs(spark, data_dir).processor_cards)


def group_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the monthly cost of active cards per household or company, counting shared cards once."""
    inputs = Inputs(spark, data_dir)
    return costs.compute_group_monthly_cost(
        _build_priced_cards(inputs), links.find_customer_groups(inputs.processor_cards)
    )


def card_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reissued card to its original, whose issue date determines whether legacy terms apply."""
    inputs = Inputs(spark, data_dir)
    issued_cards = conform_feed(inputs.card_feed("B"), "B")
    require_columns(issued_cards, ["issue_date"], "the card extract of processor B")
    return links.resolve_replacement_chains(inputs.notices, issued_cards)


def _build_priced_cards(inputs: Inputs) -> DataFrame:
    return master.price_cards(inputs.processor_cards, inputs.codes, inputs.tariffs)
