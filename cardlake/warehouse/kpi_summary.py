"""Daily KPI summary table with incremental refresh by date partition."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardlake.analytics.enrichment import enrich_with_card_holders, held_cards
from cardlake.analytics.kpis import compute_daily_kpis
from cardlake.functions.dates import is_in_dates
from cardlake.schemas import BOOLEAN, DAILY_KPIS_SCHEMA, schema
from cardlake.sources.tables import StoredTable


class KpiSummary:
    """KPI table partitioned by date. ``refreshed`` flags the partitions recomputed since the last full build."""

    def __init__(
        self, spark: SparkSession, path: str, cards: DataFrame, customers: DataFrame
    ):
        self.table = StoredTable(
            spark,
            path,
            schema(DAILY_KPIS_SCHEMA, refreshed=BOOLEAN),
            "tx_date",
            small_partitions=True,
        )
        self.held_cards = held_cards(cards, customers)

    def build(self, ledger_df: DataFrame) -> None:
        """Rebuild the summary from the full ledger."""
        self.table.replace(self._summarize(ledger_df, refreshed=False))

    def days_touched_by(self, load_df: DataFrame) -> list[date | None]:
        """Return the dates whose KPIs are affected by a load of new or late-arriving transactions."""
        return self.table.partitions_of(
            enrich_with_card_holders(load_df, self.held_cards)
        )

    def refresh(self, ledger_df: DataFrame, dates: Collection[date | None]) -> None:
        """Recompute the given dates from the ledger. Dates with no remaining rows are removed from the summary."""
        kpis_df = self._summarize(
            ledger_df.filter(is_in_dates("tx_date", dates)), refreshed=True
        )
        self.table.replace_partitions(kpis_df, dates)

    def catch_up_with(
        self, wide_table: StoredTable, dates: Collection[date | None]
    ) -> None:
        """Reconcile the given dates with the wide table, recomputing those whose transaction counts differ."""
        summary_counts_df = self.table.read(dates).select(
            "tx_date", col("total_transacciones").alias("rows")
        )
        count_diffs_df = (
            summary_counts_df.union(wide_table.read(dates).select("tx_date", lit(-1)))
            .groupBy("tx_date")
            .sum("rows")
        )
        if stale_dates := self.table.partitions_of(
            count_diffs_df.filter(col("sum(rows)") != 0)
        ):
            self.table.replace_partitions(
                compute_daily_kpis(wide_table.read(stale_dates)).withColumn(
                    "refreshed", lit(True)
                ),
                stale_dates,
            )

    def _summarize(self, ledger_df: DataFrame, refreshed: bool) -> DataFrame:
        return compute_daily_kpis(
            enrich_with_card_holders(ledger_df, self.held_cards)
        ).withColumn("refreshed", lit(refreshed))
