"""Streams over the issuer's ledger. They read prior state from their output tables, so they need no state store."""

from functools import cached_property

from pyspark.sql import DataFrame

from cardlake.analytics.enrichment import enrich_with_card_holders, held_cards
from cardlake.analytics.kpis import KPI_KEYS, compute_daily_kpis
from cardlake.functions.dates import truncate_to_month
from cardlake.operators.joins import lookup_join
from cardlake.schemas import DAILY_KPIS_SCHEMA, DATE, LEDGER_SCHEMA, schema
from cardlake.sources.scratch import materialize
from cardlake.sources.tables import StoredTable
from cardlake.streaming.base import (
    BATCH_ID_COLUMN,
    Stream,
    add_increments_idempotently,
    with_batch_id,
)
from cardlake.warehouse.wide_table import add_transactions, get_wide_table


class LedgerStream(Stream):
    """Base class for ledger streams. Joins cards and customers once per run instead of once per micro-batch."""

    schema = LEDGER_SCHEMA

    @cached_property
    def held_cards(self) -> DataFrame:
        """The cards that have a matching customer."""
        return materialize(
            held_cards(self.inputs.cards, self.inputs.customers), lasting=True
        )


class EnrichedTransactionStream(LedgerStream):
    """Appends deduplicated transactions to the wide table and quarantines those with no matching card or customer.

    Duplicates are detected against the ids in the same date partition, regardless of how late they arrive.
    """

    @property
    def transactions(self) -> StoredTable:
        """The wide table of enriched transactions."""
        return get_wide_table(self.spark, f"{self.folder}/transactions")

    def unmatched(self) -> DataFrame:
        """Return the distinct transactions with no matching card or customer."""
        return (
            self.batch_table("unmatched", LEDGER_SCHEMA)
            .read()
            .drop(BATCH_ID_COLUMN)
            .distinct()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        unmatched_df = lookup_join(batch_df, self.held_cards, ["card_id"], "left_anti")
        self.batch_table("unmatched", LEDGER_SCHEMA).replace_partition(
            unmatched_df, batch_id
        )
        add_transactions(self.transactions, batch_df, self.held_cards)

    def result(self) -> DataFrame:
        return self.transactions.read()


class DailyKpiStream(LedgerStream):
    """Adds each micro-batch to the daily KPIs, overwriting only the affected month partitions."""

    @property
    def summary(self) -> StoredTable:
        """The KPIs, partitioned by month."""
        return StoredTable(
            self.spark,
            f"{self.folder}/summary",
            with_batch_id(schema(DAILY_KPIS_SCHEMA, month=DATE)),
            "month",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich_with_card_holders(batch_df, self.held_cards)
        increments_df = materialize(
            compute_daily_kpis(enriched_df).withColumn(
                "month", truncate_to_month("tx_date")
            )
        )
        self.summary.recover()
        totals_df = self.summary.read(self.summary.partitions_of(increments_df))
        self.summary.replace_partitions(
            add_increments_idempotently(
                totals_df, increments_df, ["month", *KPI_KEYS], batch_id
            )
        )

    def result(self) -> DataFrame:
        return self.summary.read().select(*DAILY_KPIS_SCHEMA.names)
