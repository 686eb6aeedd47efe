"""Repair feed rows that were rejected only because of card ID or date formatting."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, when

from cardlake.functions.text import normalize_id
from cardlake.operators.joins import lookup_join
from cardlake.quality.cleaning import has_positive_amount, typed_columns

# Matches year, month and day with a consistent separator or none, plus an optional time without a time zone.
# Day-first and month-first dates are not repaired because their field order is ambiguous.
YEAR_FIRST_DATE_PATTERN = r"\A *([0-9]{4})([-–/.]?)([0-9]{2})\2([0-9]{2})(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)? *\z"


def repair_rows(
    rejected_df: DataFrame, known_cards: DataFrame, as_of: date
) -> DataFrame:
    """Return rejected rows that are valid after card ID and date normalization, with their original ``reasons``."""

    def repair_column(column_name: str, reason: str, replacement: Column) -> Column:
        return when(col("reasons").contains(reason), replacement).otherwise(
            col(column_name)
        )

    repairs = {
        "card_id": repair_column(
            "card_id", "unknown_card", normalize_id(col("card_id"))
        ),
        "tx_date": repair_column(
            "tx_date",
            "malformed_date",
            regexp_replace("tx_date", YEAR_FIRST_DATE_PATTERN, "$1-$3-$4"),
        ),
    }
    typed_df = (
        rejected_df.filter(has_positive_amount())
        .withColumns(repairs)
        .select(*typed_columns(), "reasons")
    )
    clean_df = lookup_join(
        typed_df.filter(col("tx_date") <= as_of), known_cards, ["card_id"], "left_semi"
    )
    return clean_df.select(*typed_df.columns)
