"""Data quality checks for the card master's assumptions about the extracts and lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from cardlake.functions.columns import unpivot_columns, is_true
from cardlake.integration.master import CODED_ATTRIBUTES
from cardlake.operators.joins import filter_duplicate_keys


def _is_from_processor(processor: str) -> Column:
    return col("processor") == processor


def check_lookup_coverage(
    cards: DataFrame, codes: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Count the lookup rows matching each raw code in use.

    An unmatched code leaves nulls in the master, while multiple matches cause join fan-out.
    """
    join_keys = ["processor", "attribute", "raw_value"]
    raw_codes = {attribute: col(f"{attribute}_raw") for attribute in CODED_ATTRIBUTES}
    used_codes = cards.select(
        "processor", unpivot_columns(raw_codes, "attribute", "raw_value")
    )
    tariff_codes = tariffs.withColumns(
        {"attribute": lit("card_type"), "raw_value": col("card_type_raw")}
    )

    def count_by_code(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(count("*").alias(count_col))

    return (
        count_by_code(used_codes, "feed_rows")
        .join(count_by_code(codes, "equivalence_matches"), join_keys, "left")
        .join(count_by_code(tariff_codes, "tariff_matches"), join_keys, "left")
        .fillna(0)
        .withColumn(
            "tariff_matches",
            when(col("attribute") == "card_type", col("tariff_matches")),
        )
    )


def find_card_conflicts(cards: DataFrame) -> DataFrame:
    """Return duplicate card ids with per-processor row counts and distinct customer, type and status counts."""
    return (
        filter_duplicate_keys(cards, "card_id")
        .groupBy("card_id")
        .agg(
            count_if(_is_from_processor("A")).alias("rows_a"),
            count_if(_is_from_processor("B")).alias("rows_b"),
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("card_type_raw").alias("type_count"),
            count_distinct("status_raw").alias("status_count"),
        )
    )


def compute_processor_overlap(customers: DataFrame, cards: DataFrame) -> DataFrame:
    """Count each segment's customers served by processor A only, B only, both or neither."""
    processor_flags = cards.groupBy("customer_id").agg(
        *(bool_or(_is_from_processor(tag)).alias(tag) for tag in ("A", "B"))
    )
    has_a = is_true(col("A"))
    has_b = is_true(col("B"))
    return (
        customers.join(processor_flags, "customer_id", "left")
        .groupBy("segment")
        .agg(
            count_if(has_a & ~has_b).alias("only_a"),
            count_if(~has_a & has_b).alias("only_b"),
            count_if(has_a & has_b).alias("with_both"),
            count_if(~has_a & ~has_b).alias("with_neither"),
        )
    )
