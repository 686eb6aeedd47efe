"""Retention for date-partitioned tables. Rows with a null date never expire.

Expired ``StoredTable`` partitions are overwritten with an empty DataFrame. Catalog table partitions are dropped
through the catalog, which deletes the files of a managed table and leaves those of an external table in place.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardlake.sources.conform import empty_frame
from cardlake.sources.tables import NULL_PARTITION, StoredTable

log = logging.getLogger(__name__)


def get_retention_cutoff(as_of: date, keep_days: int) -> date:
    """Return the earliest date within the retention period."""
    if keep_days < 0:
        raise ValueError("the retention period cannot be negative")
    return as_of - timedelta(days=keep_days)


def expire_stored_partitions(
    table: StoredTable, keep_days: int, as_of: date
) -> list[date]:
    """Truncate partitions more than ``keep_days`` before ``as_of``, and return the dates that had rows."""
    cutoff_date = get_retention_cutoff(as_of, keep_days)
    old_partitions = [
        partition
        for partition in table.stored_partitions()
        if date.fromisoformat(partition) < cutoff_date
    ]
    expired_dates = sorted(table.partitions_of(table.read(old_partitions)))
    for partition_date in expired_dates:
        table.replace_partition(empty_frame(table.spark, table.schema), partition_date)
        log.info("expired %s of %s", partition_date, table.path)
    return expired_dates


def create_daily_table(
    df: DataFrame, table_name: str, date_column: str = "tx_date"
) -> None:
    """Save ``df`` as a new managed Parquet table partitioned by date."""
    df.hint("rebalance", date_column).write.format("parquet").partitionBy(
        date_column
    ).saveAsTable(table_name)


def list_date_partitions(
    spark: SparkSession, table_name: str, date_column: str = "tx_date"
) -> list[date]:
    """Return the table's non-null partition dates in ascending order, using only catalog metadata."""
    partitions = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:table)", {"table": table_name}
    ).collect()
    values = (row["partition"].removeprefix(f"{date_column}=") for row in partitions)
    return sorted(
        date.fromisoformat(value) for value in values if value != NULL_PARTITION
    )


def drop_expired_partitions(
    spark: SparkSession,
    table_name: str,
    keep_days: int,
    as_of: date,
    date_column: str = "tx_date",
) -> list[date]:
    """Drop a catalog table's partitions more than ``keep_days`` before ``as_of``, and return their dates."""
    cutoff_date = get_retention_cutoff(as_of, keep_days)
    expired_dates = [
        partition_date
        for partition_date in list_date_partitions(spark, table_name, date_column)
        if partition_date < cutoff_date
    ]
    if expired_dates:
        partition_specs = ", ".join(
            f"PARTITION (`{date_column}` = '{partition_date}')"
            for partition_date in expired_dates
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {partition_specs}",
            {"table": table_name},
        )
        log.info(
            "dropped the days from %s to %s of %s",
            expired_dates[0],
            expired_dates[-1],
            table_name,
        )
    return expired_dates
