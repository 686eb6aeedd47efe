"""Jobs that read and load CSV deliveries from a data directory.

They read the CSV files in its ``deliveries`` subdirectory or, if that is missing, its ``feed_lines`` table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlake.defaults import BUSINESS_DATE
from cardlake.deliveries import parsing
from cardlake.deliveries.landing import read_lines
from cardlake.deliveries.loading import QualityGatedLoader, DeliveryUpsertTable
from cardlake.operators.merge import split_into_loads
from cardlake.sources import files
from cardlake.sources.inputs import Inputs
from cardlake.sources.scratch import resolve_output_folder, temporary_steps


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery into the feed schema using its own header, flagging malformed records."""
    return parsing.parse_records(_lines(spark, data_dir)).drop("line")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each delivered column from all of its values."""
    return parsing.infer_types(_lines(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each delivery's header and the documented columns."""
    return parsing.detect_header_drift(_lines(spark, data_dir))


def gated_delivery_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    min_clean_share: float = 0.9,
) -> DataFrame:
    """Load deliveries that pass the quality gate, quarantine the rest in full, and return a per-file summary."""
    loader = QualityGatedLoader(
        spark, f"{resolve_output_folder(spark, output_dir)}/gated_deliveries"
    )
    with temporary_steps(spark):
        loader.load(
            _lines(spark, data_dir),
            Inputs(spark, data_dir).known_cards,
            as_of,
            min_clean_share,
        )
    return loader.summary()


def merge_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert deliveries by transaction id in batches, applying corrections and deduplicating resent records."""
    target_table = DeliveryUpsertTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/merged_deliveries"
    )
    with temporary_steps(spark):
        for batch in split_into_loads(_lines(spark, data_dir), "file_id", loads):
            target_table.merge(batch)
    target_table.transactions.compact()
    return target_table.transactions.read()


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries_dir = f"{data_dir}/deliveries"
    return (
        read_lines(spark, [deliveries_dir])
        if files.exists(spark, deliveries_dir)
        else Inputs(spark, data_dir).feed_lines
    )
