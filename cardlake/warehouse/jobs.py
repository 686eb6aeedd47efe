"""Job entry points that load and maintain the warehouse tables from a data folder."""

from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cardlake.analytics.enrichment import (
    enrich_with_card_holders,
    enrich_transactions,
    held_cards,
)
from cardlake.defaults import BUSINESS_DATE
from cardlake.functions.columns import is_true, total
from cardlake.functions.dates import is_in_dates
from cardlake.quality import checks
from cardlake.quality.cleaning import filter_clean_rows
from cardlake.sources.inputs import Inputs
from cardlake.sources.scratch import (
    materialize,
    new_scratch_folder,
    resolve_output_folder,
)
from cardlake.sources.tables import StoredTable, store
from cardlake.sources.text_files import write_csv
from cardlake.warehouse import maintenance, retention, sharing, typed_load, wide_table
from cardlake.warehouse.kpi_summary import KpiSummary

SECOND_LOAD_FROM = BUSINESS_DATE.replace(day=1)


def typed_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    csv_path: str | None = None,
) -> DataFrame:
    """Export the clean feed as CSV, overwrite the typed table with it, and return a load summary.

    If ``csv_path`` is given, that CSV is loaded instead.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    table = typed_load.loaded_transactions(spark, folder)
    if csv_path:
        return typed_load.load_csv(table, csv_path)
    table.replace(
        write_csv(
            filter_clean_rows(inputs.feed, inputs.known_cards, as_of),
            f"{folder}/clean_transactions",
        )
    )
    return typed_load.summarize_load(table)


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    max_share: float = 0.05,
    strict: bool = False,
) -> DataFrame:
    """Write each check's result, and load the clean feed only if no check's failure rate exceeds ``max_share``.

    If ``strict`` is set, a failed gate also raises, so that a scheduler blocks downstream tasks.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    counts_df = checks.check_counts(inputs.feed, inputs.known_cards, as_of)
    results_df = store(
        checks.gate_verdicts(counts_df, dict.fromkeys(checks.CHECKS, max_share)),
        f"{folder}/gate_verdicts",
    )
    failed_checks = [
        row["check_name"] for row in results_df.collect() if not row["passed"]
    ]
    if not failed_checks:
        typed_load.loaded_transactions(spark, folder).replace(
            filter_clean_rows(inputs.feed, inputs.known_cards, as_of)
        )
    elif strict:
        raise ValueError(
            f"the feed was not loaded; it failed the checks {', '.join(failed_checks)}"
        )
    return results_df


def partitioned_clustered_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the wide table, partitioned by date and clustered by segment and network, and summarize each partition."""
    return wide_table.summarize_partitions(
        _get_or_build_wide_table(spark, data_dir, output_dir, rebuild=True)
    )


def date_range_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = True,
    start: date = date(2026, 3, 1),
    end: date = date(2026, 3, 31),
) -> DataFrame:
    """Read a date range from the wide table, using partition and column pruning.

    If ``rebuild`` is set, the table is rebuilt first.
    """
    df = wide_table.read_date_range(
        _get_or_build_wide_table(spark, data_dir, output_dir, rebuild), start, end
    )
    return df.select("tx_id", "tx_date", "segment", "card_type", "amount")


def enriched_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: date = SECOND_LOAD_FROM,
) -> DataFrame:
    """Merge two loads and a replay into a wide table without duplicates, and return daily before/after counts."""
    inputs = Inputs(spark, data_dir)
    table = wide_table.get_wide_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/merged_wide_transactions"
    )
    initial_df, incremental_df = _split_at_first_posting(
        inputs.ledger, second_load_from
    )
    card_holders_df = held_cards(inputs.cards, inputs.customers)
    wide_table.add_transactions(table, initial_df, card_holders_df)
    counts_before_df = _snapshot_daily_counts(table.read())
    for load_df in (incremental_df, incremental_df):
        wide_table.add_transactions(table, load_df, card_holders_df)
    return _compare_daily_counts(counts_before_df, table.read())


def refresh_kpi_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = True,
    second_load_from: date = SECOND_LOAD_FROM,
) -> DataFrame:
    """Recompute the KPI summary partitions affected by the latest postings, including late-arriving ones.

    If ``rebuild`` is set, the summary is first rebuilt from all earlier postings.
    """
    inputs = Inputs(spark, data_dir)
    summary = KpiSummary(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/kpi_summary",
        inputs.cards,
        inputs.customers,
    )
    initial_df, incremental_df = _split_at_first_posting(
        inputs.ledger, second_load_from
    )
    if rebuild or not summary.table.exists():
        summary.build(initial_df)
    summary.refresh(inputs.ledger, summary.days_touched_by(incremental_df))
    return summary.table.read()


def expire_partitions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUSINESS_DATE,
    keep_days: int = 365,
) -> DataFrame:
    """Apply a retention period to a fresh copy of the ledger, and return daily before/after row counts.

    Use ``warehouse_maintenance_run`` to apply retention to the persistent reporting tables.
    """
    database = f"cardlake_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :folder",
        {"folder": new_scratch_folder(spark, "retention")},
    )
    table_name = f"{database}.card_transactions"
    retention.create_daily_table(Inputs(spark, data_dir).ledger, table_name)
    counts_before_df = _snapshot_daily_counts(spark.table(table_name))
    is_expired = is_true(
        is_in_dates(
            "tx_date",
            retention.drop_expired_partitions(spark, table_name, keep_days, as_of),
        )
    )
    daily_counts_df = _compare_daily_counts(counts_before_df, spark.table(table_name))
    return daily_counts_df.select(
        "tx_date", "rows_before", is_expired.alias("expired"), "rows_after"
    )


def warehouse_maintenance_run(
    spark: SparkSession,
    data_dir: str,
    wide_dir: str | None = None,
    summary_dir: str | None = None,
    add_load: bool = True,
    load_dir: str | None = None,
    second_load_from: date = SECOND_LOAD_FROM,
    as_of: date = BUSINESS_DATE,
    keep_days: int = 365,
) -> DataFrame:
    """Add a load to the wide table and KPI summary, apply retention to both, and return a daily reconciliation.

    The load is the ledger in ``load_dir`` if given, otherwise the latest postings of the ledger in ``data_dir``.
    If ``add_load`` is false, only retention is applied. A missing table is first built from the historical postings.
    """
    inputs = Inputs(spark, data_dir)
    transactions_table = wide_table.get_wide_table(
        spark, resolve_output_folder(spark, wide_dir)
    )
    summary = KpiSummary(
        spark, resolve_output_folder(spark, summary_dir), inputs.cards, inputs.customers
    )
    if load_dir:
        history_df = inputs.ledger
        load_df = Inputs(spark, load_dir).ledger
    else:
        history_df, load_df = _split_at_first_posting(inputs.ledger, second_load_from)
    if not transactions_table.exists():
        transactions_table.replace(
            enrich_with_card_holders(history_df, summary.held_cards)
        )
    if not summary.table.exists():
        summary.build(history_df)

    counts_before_df = _snapshot_daily_counts(transactions_table.read())
    maintenance.run_maintenance(
        transactions_table, summary, load_df if add_load else None, as_of, keep_days
    )
    report_dfs = [
        counts_before_df,
        enrich_with_card_holders(
            load_df if add_load else load_df.limit(0), summary.held_cards
        ).select("tx_date"),
        transactions_table.read().select("tx_date", lit(1).alias("rows_after")),
        summary.table.read().withColumn("summary_rows", lit(1)),
    ]
    is_expired = is_true(
        col("tx_date") < retention.get_retention_cutoff(as_of, keep_days)
    )
    count_exprs = (
        total(name).alias(name)
        for name in ("rows_before", "rows_after", "summary_rows", "total_transacciones")
    )
    grouped_by_date = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_dfs,
    ).groupBy("tx_date")
    return grouped_by_date.agg(
        is_expired.alias("expired"),
        *count_exprs,
        F.sum("monto_total").alias("monto_total"),
    )


def pseudonymized_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export transactions as CSV for external sharing, identifying customers and cards by sequence number."""
    inputs = Inputs(spark, data_dir)
    export_df = sharing.pseudonymize(inputs.ledger, inputs.cards, inputs.customers)
    return write_csv(
        export_df, f"{resolve_output_folder(spark, output_dir)}/pseudonymized_export"
    )


def _get_or_build_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, rebuild: bool
) -> StoredTable:
    inputs = Inputs(spark, data_dir)
    table = wide_table.get_wide_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/wide_transactions"
    )
    if rebuild or not table.exists():
        table.replace(
            enrich_transactions(inputs.ledger, inputs.cards, inputs.customers)
        )
    return table


def _split_at_first_posting(
    ledger_df: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger at the lowest ``tx_id`` dated on or after ``split_date``. That id starts the second part."""
    split_tx_id = (
        ledger_df.filter(col("tx_date") >= split_date).agg(F.min("tx_id")).first()[0]
    )
    is_incremental = lit(False) if split_tx_id is None else col("tx_id") >= split_tx_id
    return ledger_df.filter(~is_incremental), ledger_df.filter(is_incremental)


def _snapshot_daily_counts(df: DataFrame) -> DataFrame:
    """Return daily row counts, materialized eagerly because the table is about to change."""
    return materialize(df.groupBy("tx_date").agg(count("*").alias("rows_before")))


def _compare_daily_counts(
    counts_before_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    combined_df = counts_before_df.unionByName(
        current_df.withColumn("rows_after", lit(1)), allowMissingColumns=True
    )
    return combined_df.groupBy("tx_date").agg(
        total("rows_before").alias("rows_before"),
        total("rows_after").alias("rows_after"),
        F.sum("amount").alias("total_amount"),
    )
