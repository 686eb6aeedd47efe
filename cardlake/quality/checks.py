"""Data quality checks on the raw feed, and the quality gate that compares their counts with thresholds.

Checks run on the feed as delivered: a malformed date is neither missing nor in the future, and an amount
of zero is not negative, although cleaning removes both.
"""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from cardlake.functions.columns import unpivot_columns, named, nan_as_null, total
from cardlake.quality.cleaning import parse_feed_date
from cardlake.schemas import FEED_SCHEMA

CHECKS = (
    "nulls_card_id",
    "nulls_amount",
    "nulls_tx_date",
    "duplicados",
    "duplicados_tx_id",
    "fechas_futuras",
    "card_ids_invalidos",
    "montos_negativos",
)
ROWS_READ = "rows_read"


def is_future(as_of: date) -> Column:
    """Return whether the row has a parseable date after ``as_of``."""
    return parse_feed_date() > as_of


def is_negative() -> Column:
    """Return whether the row's amount is negative."""
    return col("amount") < 0


def undocumented_columns(feed: DataFrame) -> list[str]:
    """Return the feed columns that are not in ``FEED_SCHEMA``."""
    return [name for name in feed.columns if name not in FEED_SCHEMA.names]


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return ``filled_count`` and ``missing_count`` for each ``column_name``. NaN counts as missing."""
    non_null_counts = {name: count(named(name)) for name in df.columns}
    counts_df = nan_as_null(df).select(
        count("*").alias("row_count"),
        unpivot_columns(non_null_counts, "column_name", "filled_count"),
    )
    return counts_df.withColumn(
        "missing_count", col("row_count") - col("filled_count")
    ).drop("row_count")


def null_profile(df: DataFrame) -> DataFrame:
    """Return the number of missing values in each column that has any."""
    return (
        profile_completeness(df)
        .filter(col("missing_count") > 0)
        .select("column_name", "missing_count")
    )


def count_duplicates(
    df: DataFrame, output_col: str, keys: list[str] | None = None
) -> DataFrame:
    """Count duplicates on ``keys`` (default: all columns) and return one row with the count in ``output_col``.

    Three identical rows count as two duplicates, and missing values compare equal.
    """
    groups_df = (
        nan_as_null(df)
        .groupBy(*(map(named, keys) if keys else _dedup_key_columns(df)))
        .agg(_copies())
    )
    return groups_df.agg(total(col("_copies") - 1).alias(output_col))


def unknown_card_counts(feed: DataFrame, known_cards: DataFrame) -> DataFrame:
    """Return ``row_count`` for each ``card_id`` that is not in ``known_cards``, including null."""
    return (
        feed.groupBy("card_id")
        .agg(count("*").alias("row_count"))
        .join(known_cards, "card_id", "left_anti")
    )


def row_check_counts(feed: DataFrame, known_cards: DataFrame, as_of: date) -> DataFrame:
    """Return ``observed`` by ``check_name`` for the row-level checks and for ``rows_read``.

    Unlike duplicate counts, these are additive across subsets of a feed.
    """
    metrics = {
        ROWS_READ: count("*"),
        **{
            f"nulls_{name}": count_if(col(name).isNull())
            for name in ("card_id", "amount", "tx_date")
        },
        "fechas_futuras": count_if(is_future(as_of)),
        "montos_negativos": count_if(is_negative()),
    }
    card_metrics = {"card_ids_invalidos": total("row_count")}
    counts_df = nan_as_null(feed).select(
        unpivot_columns(metrics, "check_name", "observed")
    )
    return counts_df.union(
        unknown_card_counts(feed, known_cards).select(
            unpivot_columns(card_metrics, "check_name", "observed")
        )
    )


def duplicate_counts(feed: DataFrame) -> DataFrame:
    """Return ``observed`` by ``check_name`` for exact duplicate rows and duplicate transaction ids."""
    versions_df = nan_as_null(feed).groupBy(*_dedup_key_columns(feed)).agg(_copies())
    id_counts_df = versions_df.groupBy("tx_id").agg(
        F.sum("_copies").alias("rows"), count("*").alias("versions")
    )
    metrics = {
        "duplicados": total(col("rows") - col("versions")),
        "duplicados_tx_id": total(col("rows") - 1),
    }
    return id_counts_df.select(unpivot_columns(metrics, "check_name", "observed"))


def check_counts(feed: DataFrame, known_cards: DataFrame, as_of: date) -> DataFrame:
    """Return ``observed`` by ``check_name`` for all ``CHECKS`` and for ``rows_read``."""
    return row_check_counts(feed, known_cards, as_of).union(duplicate_counts(feed))


def gate_verdicts(counts_df: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Evaluate ``check_counts`` against per-check thresholds, given as fractions of the feed's row count.

    ``allowed`` is the threshold in rows, rounded down, and ``load_allowed`` is true if every check passed.
    """
    if not thresholds or not set(thresholds) <= set(CHECKS):
        raise ValueError(f"limits must be given for some of {', '.join(CHECKS)}")

    def get_observed_count(check: str) -> Column:
        return total("observed", where=col("check_name") == check)

    def evaluate_check(check: str, threshold: float) -> Column:
        max_allowed = floor(
            get_observed_count(ROWS_READ) * lit(Decimal(str(threshold)))
        ).cast("bigint")
        return struct(
            lit(check).alias("check_name"),
            get_observed_count(check).alias("observed"),
            max_allowed.alias("allowed"),
            (get_observed_count(check) <= max_allowed).alias("passed"),
        )

    results_df = counts_df.agg(
        array(
            *(
                evaluate_check(check, threshold)
                for check, threshold in thresholds.items()
            )
        ).alias("verdicts")
    )
    return results_df.select(
        inline("verdicts"), array_min("verdicts.passed").alias("load_allowed")
    )


def _dedup_key_columns(df: DataFrame) -> list[Column]:
    """Build dedup keys. Strings outside ``FEED_SCHEMA`` can be long, so those of 32+ bytes are hashed with SHA-256."""

    def build_key_column(name: str, dtype: str) -> Column:
        value = named(name)
        if name in FEED_SCHEMA.names or dtype != "string":
            return value
        return when(octet_length(value) < 32, value.cast("binary")).otherwise(
            unhex(sha2(value, 256))
        )

    aliases = (
        name if name in FEED_SCHEMA.names else f"_other_{index}"
        for index, name in enumerate(df.columns)
    )
    return [
        build_key_column(*column).alias(alias)
        for column, alias in zip(df.dtypes, aliases)
    ]


def _copies() -> Column:
    return count("*").alias("_copies")
