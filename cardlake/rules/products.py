"""Product reclassification rules for processor cards. Conditions use raw codes, and null never satisfies one."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from cardlake.functions.columns import is_true, total
from cardlake.integration.master import get_code_mapping
from cardlake.operators.joins import lookup_join
from cardlake.operators.sizing import with_accurate_size
from cardlake.sources.conform import require_columns

LEGACY_CUTOFF = date(2020, 1, 1)


def migrate_gold(standardized_df: DataFrame, target: str = "GOLD") -> DataFrame:
    """Set processor A's non-blocked gold cards to the target type and flag them as ``migrated``."""
    applies = (
        (col("processor") == "A")
        & (col("card_type_raw") == "GOLD_A")
        & (col("status_raw") != "BLOCKED_A")
    )
    card_type = when(applies, target).otherwise(col("card_type"))
    return standardized_df.withColumns(
        {"card_type": card_type, "migrated": is_true(applies)}
    )


def legacy_silver(
    standardized_df: DataFrame, issued_before: date = LEGACY_CUTOFF
) -> DataFrame:
    """Reclassify processor B's silver cards issued before the cutoff as LEGACY_SILVER.

    Raises ``ValueError`` if the ``issue_date`` column is missing.
    """
    require_columns(standardized_df, ["issue_date"], "the card extract")
    is_silver = (col("processor") == "B") & (col("card_type_raw") == "SILVER_B")
    applies = is_silver & (col("issue_date") < issued_before)
    return standardized_df.withColumn(
        "card_type", when(applies, "LEGACY_SILVER").otherwise(col("card_type"))
    )


def apply_rules(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule_id`` and ``target_type`` from each card's first matching rule, or nulls if none matches."""
    profiled_cards = _with_profile(cards)
    first_matches = (
        _match_rules_to_profiles(profiled_cards, rules)
        .filter("applies")
        .groupBy("profile")
        .agg(
            F.min("rule_id").alias("rule_id"),
            min_by("target_type", "rule_id").alias("target_type"),
        )
    )
    return lookup_join(
        profiled_cards, with_accurate_size(first_matches), ["profile"], "left"
    ).drop("profile")


def audit_rules(cards: DataFrame, rules: DataFrame, codes: DataFrame) -> DataFrame:
    """Count the cards affected by each rule and validate its target type.

    ``reclassified_cards`` counts the ``matching_cards`` that no earlier rule matches.
    ``undated_cards`` counts cards that meet the other conditions but lack the required issue date.
    ``target_is_standard`` indicates whether the target type exists in the code lookup.
    """
    applies = col("applies")
    first_rule_id = F.min(when(applies, col("rule_id"))).over(
        Window.partitionBy("profile")
    )
    rule_counts = (
        _match_rules_to_profiles(_with_profile(cards), rules)
        .withColumn("wins", col("rule_id") == first_rule_id)
        .groupBy("rule_id")
        .agg(
            total("cards", where=applies).alias("matching_cards"),
            total("cards", where=col("wins")).alias("reclassified_cards"),
            total("cards", where=applies.isNull()).alias("undated_cards"),
        )
    )
    standard_types = get_code_mapping(codes, "card_type").select(
        col("card_type").alias("target_type"), lit(True).alias("target_is_standard")
    )
    return (
        rules.join(rule_counts, "rule_id", "left")
        .join(standard_types.distinct(), "target_type", "left")
        .select(
            "rule_id", "target_type", "target_is_standard", *rule_counts.columns[1:]
        )
        .fillna(0)
        .fillna(False)
    )


def _with_profile(cards: DataFrame) -> DataFrame:
    """Add ``profile``, a struct of all columns that a rule can test, for use as a null-safe join key."""
    issue_date = (
        col("issue_date") if "issue_date" in cards.columns else lit(None).cast("date")
    )
    return cards.withColumn(
        "profile",
        struct(
            "processor", "card_type_raw", "status_raw", issue_date.alias("issue_date")
        ),
    )


def _match_rules_to_profiles(profiled_cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Count ``cards`` per distinct profile and join the rules that match its processor, type and status.

    ``applies`` is the result of the issue date check, or null if a required date is missing. A rule's null
    processor or type is a wildcard, so each profile is exploded into all four possible join keys.
    """
    profile = col("profile")
    wildcard = lit(None).cast("string")
    join_keys = [
        struct(processor.alias("processor"), card_type.alias("card_type_raw"))
        for processor in (profile["processor"], wildcard)
        for card_type in (profile["card_type_raw"], wildcard)
    ]
    profile_counts = profiled_cards.groupBy(profile).agg(count("*").alias("cards"))
    candidates = profile_counts.withColumn(
        "scope", explode(array_distinct(array(*join_keys)))
    )
    excluded_status = col("except_status_raw")
    cutoff_date = col("issued_before")
    return (
        lookup_join(
            candidates,
            rules.withColumn("scope", struct("processor", "card_type_raw")),
            ["scope"],
        )
        .filter(excluded_status.isNull() | (profile["status_raw"] != excluded_status))
        .withColumn(
            "applies", cutoff_date.isNull() | (profile["issue_date"] < cutoff_date)
        )
    )
