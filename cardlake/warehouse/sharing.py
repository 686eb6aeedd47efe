"""Pseudonymization of transactions for sharing without names or ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from cardlake.operators.joins import lookup_join
from cardlake.operators.windows import (
    BLOCK_COLUMNS,
    apply_block_window,
    position,
    with_blocks,
)

ALIAS_PREFIX = "Cliente "


def pseudonymize(
    ledger_df: DataFrame, cards_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return the transactions with a matching card and customer, replacing identifiers with sequence numbers.

    Customers are numbered in id order, as are each customer's cards. This removes direct identifiers from
    the output, but anyone with the customer table can still re-identify the customers.
    """
    numbered_customers_df = _with_row_number(
        customers_df, [], "customer_id", "customer_no"
    )
    numbered_cards_df = _with_row_number(
        cards_df, ["customer_id"], "card_id", "card_no"
    )
    card_holders_df = lookup_join(
        numbered_cards_df, numbered_customers_df, ["customer_id"], like=cards_df
    )
    customer_alias = concat(lit(ALIAS_PREFIX), col("customer_no").cast("string")).alias(
        "customer_alias"
    )
    enriched_df = lookup_join(ledger_df, card_holders_df, ["card_id"])
    return enriched_df.select(
        customer_alias, "card_no", "segment", "card_type", "amount", "tx_date"
    )


def _with_row_number(
    df: DataFrame, partition_by: list[str], order_by: str, output_column: str
) -> DataFrame:
    return apply_block_window(
        with_blocks(df, partition_by, [order_by]),
        partition_by,
        [order_by],
        **{output_column: position()}
    ).drop(*BLOCK_COLUMNS)
