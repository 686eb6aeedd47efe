"""The typed table of clean feed transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cardlake.schemas import CLEAN_FEED_SCHEMA
from cardlake.sources.conform import conform_to_schema
from cardlake.sources.csv_records import parse_fields
from cardlake.sources.scratch import temporary_steps
from cardlake.sources.tables import StoredTable


def loaded_transactions(spark: SparkSession, folder: str) -> StoredTable:
    """Return the typed transactions table under ``folder``, with its fixed four-column schema."""
    return StoredTable(spark, f"{folder}/loaded_transactions", CLEAN_FEED_SCHEMA)


def load_csv(table: StoredTable, csv_path: str) -> DataFrame:
    """Overwrite the table from a CSV with a header, and return a one-row load summary.

    A missing column or a value that cannot be cast fails the load and leaves the existing data unchanged.
    """
    with temporary_steps(table.spark):
        table.replace(
            conform_to_schema(
                parse_fields(table.spark, csv_path), table.schema, csv_path
            )
        )
    return summarize_load(table)


def summarize_load(table: StoredTable) -> DataFrame:
    """Return the table's row count, null id count, total amount and date range."""
    return table.read().agg(
        count("*").alias("rows_loaded"),
        count_if(col("tx_id").isNull()).alias("null_tx_ids"),
        F.sum("amount").alias("total_amount"),
        F.min("tx_date").alias("first_date"),
        F.max("tx_date").alias("last_date"),
    )
