"""Standardize and price the processors' cards.

The lookup tables are maintained manually, and the master exposes their data quality issues instead of hiding them:
unmatched cards are kept with nulls, and a duplicated lookup key produces two rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardlake.functions.dates import build_audit_columns
from cardlake.functions.money import compute_tariff_cost
from cardlake.operators.joins import lookup_join
from cardlake.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, schema
from cardlake.sources.tables import StoredTable

# Composite key, because card ids are not consistent across processors.
CARD_KEY = ["processor", "card_id"]
CODED_ATTRIBUTES = ("card_type", "status")

PRICED_CARDS_SCHEMA = schema(
    card_id=STRING,
    customer_id=BIGINT,
    card_type=STRING,
    status=STRING,
    processor=STRING,
    interest_rate=DOUBLE,
    commission=DOUBLE,
    insurance_fee=DOUBLE,
    monthly_total_cost=DOUBLE,
)
MASTER_SCHEMA = schema(PRICED_CARDS_SCHEMA, load_date=DATE, load_timestamp=TIMESTAMP)


def get_code_mapping(codes: DataFrame, attribute: str) -> DataFrame:
    """Return the code mapping for one attribute as ``processor``, ``<attribute>_raw`` and ``<attribute>``."""
    return codes.filter(col("attribute") == attribute).select(
        "processor",
        col("raw_value").alias(f"{attribute}_raw"),
        col("value_standard").alias(attribute),
    )


def standardize(
    cards: DataFrame, codes: DataFrame, attributes: tuple[str, ...] = CODED_ATTRIBUTES
) -> DataFrame:
    """Add each attribute's standard value, keeping the raw code in ``<attribute>_raw``."""
    for attribute in attributes:
        joined = lookup_join(
            cards,
            get_code_mapping(codes, attribute),
            ["processor", f"{attribute}_raw"],
            "left",
        )
        cards = joined.select(*cards.columns, attribute)
    return cards


def attach_tariffs(cards: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Left-join tariffs on processor and raw card type, so cards without a standard type are still priced."""
    joined = lookup_join(cards, tariffs, ["processor", "card_type_raw"], "left")
    return joined.select(*cards.columns, "interest_rate", "commission", "insurance_fee")


def price_cards(cards: DataFrame, codes: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add the standard type and status, the tariff and ``monthly_total_cost``."""
    return attach_tariffs(standardize(cards, codes), tariffs).withColumn(
        "monthly_total_cost", compute_tariff_cost()
    )


def financial_master(
    cards: DataFrame, codes: DataFrame, tariffs: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Build the master rows: price every card, including blocked ones, and add the load audit columns."""
    return (
        price_cards(cards, codes, tariffs)
        .withColumns(build_audit_columns(loaded_at))
        .select(*MASTER_SCHEMA.names)
    )


def get_master_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the master table, partitioned by load date and clustered on the columns that reports filter by."""
    return StoredTable(
        spark,
        path,
        MASTER_SCHEMA,
        "load_date",
        ("processor", "customer_id", "card_type", "status"),
    )
