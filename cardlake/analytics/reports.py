"""Standard reports. String comparisons are exact, nulls form their own group, and duplicate rows are counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    inline,
    lit,
    try_divide,
)

from cardlake.analytics.enrichment import aggregate_by_customer
from cardlake.operators.joins import lookup_join
from cardlake.operators.ordering import balanced_sort, literal_rows
from cardlake.operators.percentiles import exact_percentiles


def build_volume_aggregates() -> list[Column]:
    """Return the transaction count and total amount aggregates, with the aliases shared by volume reports."""
    return [
        count("*").alias("total_transacciones"),
        F.sum("amount").alias("monto_total"),
    ]


def build_volume_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up ``build_volume_aggregates`` results to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("total_transacciones", "monto_total")]


def preview(table: DataFrame, rows: int = 5) -> DataFrame:
    """Return a few arbitrary rows, collected eagerly because writing a ``limit`` would open every table file."""
    return table.sparkSession.range(0, 1, 1, 1).select(
        inline(literal_rows(table.take(rows), table.schema))
    )


def customers_by_segment(customers: DataFrame) -> DataFrame:
    """Count the customers in each segment, ordered by segment."""
    counts = customers.groupBy("segment").agg(
        count("customer_id").alias("total_clientes")
    )
    return counts.orderBy(asc_nulls_last("segment"))


def volume_by_card_type(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute the transaction count and total amount per card network, largest total first."""
    card_totals = ledger.groupBy("card_id").agg(*build_volume_aggregates())
    network_totals = (
        card_totals.join(cards, "card_id")
        .groupBy("card_type")
        .agg(*build_volume_rollup_aggregates())
    )
    return network_totals.orderBy(desc_nulls_last("monto_total"))


def card_holders(
    customers: DataFrame, cards: DataFrame, status: str = "Blocked"
) -> DataFrame:
    """Return the holder of each card with the given status. A customer appears once per matching card."""
    holders = lookup_join(
        cards.filter(col("status") == status), customers, ["customer_id"]
    )
    return holders.select("full_name", "segment", "card_type", "status")


def mean_amount_by_name(
    ledger: DataFrame, cards: DataFrame, customers: DataFrame, more_than: int = 3
) -> DataFrame:
    """Compute the mean amount for each customer name whose transaction count exceeds ``more_than``.

    Customers with the same name are grouped together. Null amounts count toward the threshold but not the mean.
    """
    totals = aggregate_by_customer(
        ledger, cards, rows=count("*"), amounts=count("amount"), spent=F.sum("amount")
    )
    mean_amount = try_divide(F.sum("spent"), F.sum("amounts"))
    return (
        totals.join(customers, "customer_id")
        .groupBy("full_name")
        .agg(F.sum("rows").alias("rows"), mean_amount.alias("monto_promedio"))
        .filter(col("rows") > more_than)
        .drop("rows")
    )


def compute_amount_percentile(ledger: DataFrame, fraction: float = 0.9) -> DataFrame:
    """Return one row with the exact amount percentile as ``threshold``, which is null if there are no amounts."""
    percentiles = exact_percentiles(ledger, [], "amount", {"threshold": fraction})
    return percentiles.agg(F.max("threshold").alias("threshold"))


def above_percentile(ledger: DataFrame, fraction: float = 0.9) -> DataFrame:
    """Return the transactions strictly above the exact percentile, largest first.

    The threshold is computed eagerly so the filter can be pushed down to the Parquet scan.
    """
    threshold = compute_amount_percentile(ledger, fraction).first()["threshold"]
    return balanced_sort(
        ledger.filter(col("amount") > lit(threshold)).select("tx_id", "amount"),
        desc("amount"),
    )


def orphan_transactions(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the transactions whose ``card_id`` is null or has no match in ``cards``."""
    orphans = lookup_join(ledger, cards.select("card_id"), ["card_id"], "left_anti")
    return orphans.select("tx_id", "card_id", "amount")
