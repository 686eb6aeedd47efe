"""Enrich ledger transactions with card and customer attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import lookup_join
from cardlake.schemas import WIDE_TRANSACTIONS_SCHEMA


def held_cards(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Join cards to their customers, dropping cards with no matching customer."""
    return lookup_join(
        cards.withColumnRenamed("status", "card_status"), customers, ["customer_id"]
    )


def enrich_transactions(
    ledger: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one denormalized row per ledger row with a matching card and customer, preserving duplicates.

    Cards are joined to customers first, so the ledger is joined once and shuffled at most once.
    """
    return enrich_with_card_holders(ledger, held_cards(cards, customers))


def enrich_with_card_holders(ledger: DataFrame, card_holders: DataFrame) -> DataFrame:
    """Enrich the ledger with a precomputed ``held_cards`` result, which callers can reuse across loads."""
    return lookup_join(ledger, card_holders, ["card_id"]).select(
        *WIDE_TRANSACTIONS_SCHEMA.names
    )


def aggregate_by_customer(
    ledger: DataFrame, cards: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute additive aggregates (counts and sums) per customer, pre-aggregating by card before the join."""
    card_totals = ledger.groupBy("card_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    with_customer_id = card_totals.join(
        cards.select("card_id", "customer_id"), "card_id"
    )
    return with_customer_id.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in aggregates)
    )
