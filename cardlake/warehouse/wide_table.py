"""Wide transaction table, partitioned by date and clustered on the columns that reports filter by."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardlake.analytics.enrichment import enrich_with_card_holders
from cardlake.schemas import LEDGER_SCHEMA, WIDE_TRANSACTIONS_SCHEMA
from cardlake.sources.scratch import materialize, temporary_steps
from cardlake.sources.tables import StoredTable


def get_wide_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the wide table at ``path``. Transactions with a null date get their own partition."""
    return StoredTable(
        spark, path, WIDE_TRANSACTIONS_SCHEMA, "tx_date", ("segment", "card_type")
    )


def read_date_range(table: StoredTable, start: date, end: date) -> DataFrame:
    """Read the rows from ``start`` to ``end`` inclusive, scanning only those date partitions."""
    partition_dates = [
        start + timedelta(days=offset) for offset in range((end - start).days + 1)
    ]
    return table.read(partition_dates).filter(col("tx_date").between(start, end))


def summarize_partitions(table: StoredTable) -> DataFrame:
    """Return the row count, cluster count and total amount for each date partition."""
    return (
        table.read()
        .groupBy("tx_date", *table.cluster_by)
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
        .groupBy("tx_date")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("cluster_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def add_transactions(
    table: StoredTable,
    batch_df: DataFrame,
    holders_df: DataFrame,
    keep_copies: bool = False,
) -> None:
    """Deduplicate a ledger batch and append its new transactions to their date partitions.

    ``holders_df`` is the result of ``held_cards``. With ``keep_copies``, duplicates within the batch are preserved.
    Duplicates of a transaction share a date, so only the batch's date partitions and ID range are compared.
    Existing files are never modified. The load is idempotent: a retry, even after a partial failure, appends only
    the missing rows.
    """
    bounds = (
        batch_df.groupBy("tx_date")
        .agg(F.min("tx_id").alias("first"), F.max("tx_id").alias("last"))
        .collect()
    )
    if not bounds:
        return
    in_id_range = col("tx_id").between(
        min(row["first"] for row in bounds), max(row["last"] for row in bounds)
    )
    existing_df = table.read([row["tx_date"] for row in bounds]).filter(in_id_range)
    if keep_copies:
        new_df = batch_df.select(*LEDGER_SCHEMA.names).exceptAll(
            existing_df.select(*LEDGER_SCHEMA.names)
        )
    else:
        new_df = batch_df.dropDuplicates(["tx_id"]).join(
            existing_df.select("tx_id"), "tx_id", "left_anti"
        )
    with temporary_steps(table.spark):
        new_df = materialize(new_df)
        if not new_df.isEmpty():
            table.append(enrich_with_card_holders(new_df, holders_df))
