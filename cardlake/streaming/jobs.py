"""Streaming job entry points. Each run processes the files added since the last run with the same output folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlake.defaults import BUSINESS_DATE
from cardlake.sources.inputs import Inputs
from cardlake.streaming.cards import CardStateStream
from cardlake.streaming.deliveries import CsvDeliveryStream
from cardlake.streaming.feed import (
    CleanTransactionStream,
    HighUsageAlertStream,
    QualityCountStream,
)
from cardlake.streaming.ledger import DailyKpiStream, EnrichedTransactionStream


def stream_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Validate new feed rows and route each to the typed table or the quarantine table."""
    return CleanTransactionStream(
        Inputs(spark, data_dir), f"{output_dir}/clean_stream", as_of
    ).catch_up(landing_dir)


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Update the running counts of all data quality checks with new feed rows."""
    return QualityCountStream(
        Inputs(spark, data_dir), f"{output_dir}/quality_stream", as_of
    ).catch_up(landing_dir)


def stream_high_usage_alerts(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Emit an alert when new feed rows qualify a bronze card for the month's reduced commission."""
    return HighUsageAlertStream(
        Inputs(spark, data_dir), f"{output_dir}/alert_stream", as_of
    ).catch_up(landing_dir)


def stream_enriched_transactions(
    spark: SparkSession, data_dir: str, landing_dir: str, output_dir: str
) -> DataFrame:
    """Append new ledger rows to the wide table, skipping duplicate transactions."""
    return EnrichedTransactionStream(
        Inputs(spark, data_dir), f"{output_dir}/wide_stream"
    ).catch_up(landing_dir)


def stream_kpi_summary(
    spark: SparkSession, data_dir: str, landing_dir: str, output_dir: str
) -> DataFrame:
    """Update the daily KPIs with new ledger rows, counting late rows under their transaction date."""
    return DailyKpiStream(Inputs(spark, data_dir), f"{output_dir}/kpi_stream").catch_up(
        landing_dir
    )


def stream_card_state(
    spark: SparkSession, data_dir: str, landing_dir: str, output_dir: str
) -> DataFrame:
    """Apply new change notices, which may arrive out of order, to the card state table."""
    return CardStateStream(
        Inputs(spark, data_dir), f"{output_dir}/card_stream"
    ).catch_up(landing_dir)


def stream_csv_deliveries(
    spark: SparkSession, data_dir: str, landing_dir: str, output_dir: str
) -> DataFrame:
    """Ingest new CSV deliveries and return the record counts and total amount per file."""
    return CsvDeliveryStream(
        Inputs(spark, data_dir), f"{output_dir}/delivery_stream"
    ).catch_up(landing_dir)
