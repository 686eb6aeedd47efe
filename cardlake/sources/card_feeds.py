"""Normalize the processors' card extracts and code lookup to common schemas."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cardlake.schemas import RAW_CODE_PREFIX, card_feed_column_map


def conform_feed(
    feed: DataFrame, processor: str, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename an extract's columns to the canonical names and add a ``processor`` column.

    ``column_map`` maps source names to canonical names. By default, source names are suffixed with
    the processor ID, and ``issue_date`` is kept if present.
    """
    if column_map is None:
        optional_columns = (
            {"issue_date": "issue_date"} if "issue_date" in feed.columns else {}
        )
        column_map = card_feed_column_map(processor) | optional_columns
    renamed_columns = [
        col(source).alias(target) for source, target in column_map.items()
    ]
    return feed.select(*renamed_columns, lit(processor).alias("processor"))


def union_processor_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Conform and union all extracts, keeping duplicates and filling missing columns with null."""
    conformed_feeds = [
        conform_feed(feed, processor) for processor, feed in feeds.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        conformed_feeds,
    )


def known_card_ids(processor_cards: DataFrame) -> DataFrame:
    """Return the distinct non-null card IDs across all processors."""
    return processor_cards.select("card_id").dropna().distinct()


def build_code_lookup(equivalences: DataFrame) -> DataFrame:
    """Unpivot to one row per raw code: attribute, processor, raw_value, value_standard and ``equivalents``.

    With the processor in a column, a code lookup is an equi-join instead of a nested loop join on an OR condition.
    Duplicate rows are kept because each counts as a match. ``equivalents`` lists every processor's code
    from the same source row.
    """
    raw_codes = [
        struct(
            lit(name.removeprefix(RAW_CODE_PREFIX).upper()).alias("processor"),
            col(name).alias("raw_value"),
        )
        for name in equivalences.columns
        if name.startswith(RAW_CODE_PREFIX)
    ]
    nested_df = equivalences.select(
        "attribute", "value_standard", array(*raw_codes).alias("equivalents")
    )
    return nested_df.select("*", inline("equivalents")).dropna(
        subset=["attribute", "raw_value"]
    )
