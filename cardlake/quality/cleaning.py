"""Validation rules that split the feed into clean and rejected rows.

A row is clean if its card appears in a processor extract, its amount is positive, and its date is a valid
``yyyy-MM-dd`` date that is not in the future. Values are never trimmed or repaired, NaN counts as missing, and
a missing or duplicate transaction id does not cause rejection.
"""

from datetime import date
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from cardlake.functions.columns import is_true, nan_as_null
from cardlake.functions.dates import parse_date
from cardlake.operators.joins import lookup_join

CARD_KNOWN_COLUMN = "_card_known"


def parse_feed_date() -> Column:
    """Parse ``tx_date``, returning null if it is missing or malformed."""
    return parse_date(col("tx_date"))


def has_positive_amount() -> Column:
    """Return whether the amount is positive and not NaN; never null."""
    return is_true((col("amount") > 0) & ~isnan("amount"))


def typed_columns() -> list[Column]:
    """Return the feed schema's columns, with ``tx_date`` parsed as a date."""
    return [
        col("tx_id"),
        col("card_id"),
        col("amount"),
        parse_feed_date().alias("tx_date"),
    ]


def keep_known_cards(feed: DataFrame, known_cards: DataFrame) -> DataFrame:
    """Return the rows whose ``card_id`` is in ``known_cards``."""
    return lookup_join(feed, known_cards, ["card_id"], "left_semi").select(feed["*"])


def filter_unknown_cards(feed: DataFrame, known_cards: DataFrame) -> DataFrame:
    """Return the rows whose ``card_id`` is null or not in ``known_cards``."""
    return lookup_join(feed, known_cards, ["card_id"], "left_anti").select(feed["*"])


def flag_known_cards(
    feed: DataFrame, known_cards: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the boolean column ``CARD_KNOWN_COLUMN``. ``like`` is forwarded to ``lookup_join``."""
    flagged_df = lookup_join(
        feed,
        known_cards.withColumn(CARD_KNOWN_COLUMN, lit(True)),
        ["card_id"],
        "left",
        like,
    )
    return flagged_df.withColumn(CARD_KNOWN_COLUMN, is_true(col(CARD_KNOWN_COLUMN)))


def filter_valid_amount_and_date(feed: DataFrame, as_of: date) -> DataFrame:
    """Return the typed rows with a valid amount and date, without validating the card.

    Jobs that already join the card extracts use this and rely on that join to validate the card.
    """
    return (
        feed.filter(has_positive_amount())
        .select(*typed_columns())
        .filter(col("tx_date") <= as_of)
    )


def filter_clean_rows(
    feed: DataFrame, known_cards: DataFrame, as_of: date
) -> DataFrame:
    """Return the clean rows, including duplicates, with only the feed schema's columns."""
    clean_df = lookup_join(
        filter_valid_amount_and_date(feed, as_of),
        known_cards,
        ["card_id"],
        "left_semi",
        like=feed,
    )
    return clean_df.select("tx_id", "card_id", "amount", "tx_date")


def rejection_reasons(as_of: date) -> Column:
    """Return the comma-separated rejection reasons for a row from ``flag_known_cards``; empty for a clean row."""
    card_id = col("card_id")
    amount = col("amount")
    raw_date = col("tx_date")
    date_reason = (
        when(raw_date.isNull(), "missing_date")
        .when(parse_feed_date() <= as_of, None)
        .when(parse_feed_date().isNull(), "malformed_date")
        .otherwise("future_date")
    )
    return concat_ws(
        ",",
        when(card_id.isNull(), "missing_card").when(
            ~col(CARD_KNOWN_COLUMN), "unknown_card"
        ),
        when(amount.isNull() | isnan(amount), "missing_amount")
        .when(amount < 0, "negative_amount")
        .when(amount == 0, "zero_amount"),
        date_reason,
    )


def with_rejection_reasons(
    feed: DataFrame, known_cards: DataFrame, as_of: date
) -> DataFrame:
    """Add each row's ``rejection_reasons`` as ``reasons``, and replace NaN with null."""
    flagged_df = flag_known_cards(feed, known_cards)
    return nan_as_null(
        flagged_df.select(feed["*"], rejection_reasons(as_of).alias("reasons"))
    )


def rejected_rows(feed: DataFrame, known_cards: DataFrame, as_of: date) -> DataFrame:
    """Return the rows that fail validation, with all their rejection reasons."""
    return with_rejection_reasons(feed, known_cards, as_of).filter(col("reasons") != "")


def cleaning_yield(feed: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return a single row with the row counts before and after cleaning."""
    clean_count = clean_df.agg(count("*")).scalar()
    return feed.agg(count("*").alias("rows_read")).withColumn("rows_kept", clean_count)


def cleaning_funnel(feed: DataFrame, known_cards: DataFrame, as_of: date) -> DataFrame:
    """Count the rows retained and removed by each cleaning step in a single pass."""
    has_amount = col("amount").isNotNull() & ~isnan("amount")
    steps = {
        "read": lit(True),
        "complete": col("card_id").isNotNull()
        & has_amount
        & col("tx_date").isNotNull(),
        "not_future": col("tx_date") <= as_of,
        "known_card": col(CARD_KNOWN_COLUMN),
        "positive": col("amount") > 0,
    }
    pass_counts = [
        count_if(cumulative_predicate)
        for cumulative_predicate in accumulate(steps.values(), and_)
    ]
    step_structs = [
        struct(
            lit(step_no).alias("step_no"),
            lit(name).alias("step_name"),
            rows_out.alias("rows_left"),
            (rows_in - rows_out).alias("rows_removed"),
        )
        for step_no, (name, rows_in, rows_out) in enumerate(
            zip(steps, pass_counts[:1] + pass_counts, pass_counts), start=1
        )
    ]
    flagged_df = flag_known_cards(feed.select(*typed_columns()), known_cards)
    return flagged_df.agg(array(*step_structs).alias("steps")).select(inline("steps"))
