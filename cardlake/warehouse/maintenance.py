"""Routine maintenance of the wide table and its KPI summary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardlake.functions.columns import is_true
from cardlake.sources.tables import StoredTable
from cardlake.warehouse.kpi_summary import KpiSummary
from cardlake.warehouse.retention import expire_stored_partitions, get_retention_cutoff
from cardlake.warehouse.wide_table import add_transactions


def run_maintenance(
    wide_table: StoredTable,
    summary: KpiSummary,
    load_df: DataFrame | None,
    as_of: date,
    keep_days: int,
) -> None:
    """Add a ledger load, including its duplicate rows, to both tables in place, then expire old partitions.

    Without a load, only retention is applied. Late rows for expired dates are discarded. Each step derives its
    pending work from the tables, so the run is idempotent and can be retried without losing or duplicating rows.
    """
    cutoff_date = get_retention_cutoff(as_of, keep_days)
    summary.table.recover()
    if load_df is not None:
        retained_df = load_df.filter(~is_true(col("tx_date") < cutoff_date))
        add_transactions(wide_table, retained_df, summary.held_cards, keep_copies=True)
        summary.catch_up_with(wide_table, wide_table.partitions_of(retained_df))
    for table in (wide_table, summary.table):
        expire_stored_partitions(table, keep_days, as_of)
