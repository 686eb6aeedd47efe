"""Change data capture (CDC) processing for the processors' change notices.

Each notice contains a card's full new state. Notices can be late or duplicated, so they are ordered by
effective time and then by arrival. Notices without a timestamp cannot be ordered and are ignored.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, date_add, desc, lit, struct, when

from cardlake.integration.master import (
    CARD_KEY,
    PRICED_CARDS_SCHEMA,
    price_cards,
    get_code_mapping,
    standardize,
)
from cardlake.operators.joins import asof_join, lookup_join
from cardlake.operators.merge import KeyedTable, latest_per_key
from cardlake.operators.windows import (
    BLOCK,
    HOT,
    following,
    apply_block_window,
    position,
    lag_value,
    top_n_per_group,
    with_blocks,
)
from cardlake.schemas import BIGINT, BOOLEAN, TIMESTAMP, schema
from cardlake.sources.scratch import materialize, temporary_steps

CHANGE_ORDER_COLUMNS = ["changed_at", "update_id"]
CARD_STATE_COLUMNS = ["customer_id", "card_type_raw", "status_raw"]


def select_timestamped_changes(notices: DataFrame) -> DataFrame:
    """Drop notices without a timestamp and select the key, state and ordering columns."""
    return notices.dropna(subset=["changed_at"]).select(
        *CARD_KEY, *CARD_STATE_COLUMNS, "removed", *CHANGE_ORDER_COLUMNS
    )


class CurrentMaster:
    """A stored table of priced cards, updated incrementally from change notices.

    Each row records its source notice, and removed cards are kept as tombstones. This identifies late
    and duplicate notices, so loads are idempotent and can be applied in any order.
    """

    def __init__(
        self, spark: SparkSession, path: str, codes: DataFrame, tariffs: DataFrame
    ):
        table_schema = schema(
            PRICED_CARDS_SCHEMA, update_id=BIGINT, changed_at=TIMESTAMP, removed=BOOLEAN
        )
        self._table = KeyedTable(spark, path, table_schema, CARD_KEY)
        self._lookups = (codes, tariffs)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._table.exists()

    def load_extracts(self, cards: DataFrame) -> None:
        """Rebuild the table from the processors' full extracts."""
        cdc_defaults = {
            "update_id": lit(None),
            "changed_at": lit(None),
            "removed": lit(False),
        }
        self._table.replace(
            price_cards(cards, *self._lookups).withColumns(cdc_defaults)
        )

    def apply(self, notices: DataFrame) -> None:
        """Insert, reprice and delete cards from the notices, skipping those superseded by a stored change."""
        with temporary_steps(notices.sparkSession):
            changes = self._table.newer(
                select_timestamped_changes(notices), CHANGE_ORDER_COLUMNS
            )
            tombstones = changes.filter("removed").drop(*CARD_STATE_COLUMNS)
            priced_cards = price_cards(changes.filter(~col("removed")), *self._lookups)
            self._table.upsert(
                changes, priced_cards.unionByName(tombstones, allowMissingColumns=True)
            )

    def compact(self) -> None:
        """Compact the table once enough incremental loads have accumulated to slow down reads."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the non-deleted cards. ``update_id`` is null for rows that still come from the extracts."""
        return self._table.read().filter(~col("removed")).drop("removed")


def get_cards_as_of(
    cards: DataFrame, notices: DataFrame, as_of: date, extracted_on: date
) -> DataFrame:
    """Return an end-of-day snapshot of the cards by applying notices effective through ``as_of`` to the extracts."""
    if as_of < extracted_on:
        raise ValueError(
            f"nothing tells how the cards stood before the extracts of {extracted_on}"
        )
    effective_changes = select_timestamped_changes(notices).filter(
        col("changed_at").cast("date") <= as_of
    )
    latest = materialize(
        latest_per_key(effective_changes, CARD_KEY, CHANGE_ORDER_COLUMNS)
    )
    unchanged = lookup_join(cards, latest, CARD_KEY, "left_anti").select(
        *CARD_KEY, *CARD_STATE_COLUMNS
    )
    return unchanged.unionByName(
        latest.filter(~col("removed")).select(*unchanged.columns)
    )


def compute_load_diff(
    cards: DataFrame, notices: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the cards added, removed or changed by the notices, comparing cardholders and standard codes.

    Only cards with a notice can differ, so all other extract rows are filtered out early.
    """
    latest = materialize(
        latest_per_key(
            select_timestamped_changes(notices), CARD_KEY, CHANGE_ORDER_COLUMNS
        )
    )
    old = lookup_join(cards, latest, CARD_KEY, "left_semi").select(
        *CARD_KEY, *CARD_STATE_COLUMNS, lit(False).alias("new")
    )
    new = latest.filter(~col("removed")).select(
        *CARD_KEY, *CARD_STATE_COLUMNS, lit(True).alias("new")
    )
    in_old, in_new = col("in_old"), col("in_new")
    change_kind = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "removed")
        .when(bool_or(in_old != in_new), "changed")
    )
    return (
        standardize(old.unionByName(new), codes)
        .groupBy(*CARD_KEY, "customer_id", "card_type", "status")
        .agg(bool_or(~col("new")).alias("in_old"), bool_or("new").alias("in_new"))
        .groupBy(*CARD_KEY)
        .agg(change_kind.alias("change_kind"))
        .dropna(subset=["change_kind"])
    )


def build_version_history(notices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of numbered card versions, each valid from its notice until the next version.

    Timestamp ties are resolved by latest arrival. Notices that leave the state unchanged create no version.
    """
    order_by = ["changed_at"]
    state = struct(*CARD_STATE_COLUMNS, "removed")

    def deduplicate_notices(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, [*CARD_KEY, BLOCK, *order_by, HOT], [desc("update_id")], 1, "_arrival"
        )

    deduplicated = with_blocks(
        select_timestamped_changes(notices),
        CARD_KEY,
        order_by,
        gather=True,
        merge=deduplicate_notices,
    )
    with_previous_state = apply_block_window(
        deduplicated, CARD_KEY, order_by, before=lag_value(state, "changed_at")
    )
    state_changes = with_previous_state.filter(~state.eqNullSafe(col("before")))
    versions = apply_block_window(
        state_changes,
        CARD_KEY,
        order_by,
        version_no=position(),
        valid_to=following(col("changed_at"), "changed_at"),
    )
    return versions.select(
        *CARD_KEY,
        "version_no",
        *CARD_STATE_COLUMNS,
        "removed",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def find_spend_while_blocked(
    transactions: DataFrame, notices: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return transactions whose card was blocked at the start of the transaction date, with the blocking notice.

    The feed has no processor column, so notices from all processors are matched on card id.
    """
    blocked_codes = (
        get_code_mapping(codes, "status").filter(col("status") == "BLOCKED").distinct()
    )
    events = lookup_join(
        select_timestamped_changes(notices),
        blocked_codes,
        ["processor", "status_raw"],
        "left",
    ).select(
        "card_id",
        date_add(col("changed_at").cast("date"), 1).alias("tx_date"),
        struct(
            *CHANGE_ORDER_COLUMNS,
            (col("status").isNotNull() & ~col("removed")).alias("blocks"),
        ).alias("notice"),
    )
    return (
        asof_join(transactions, events, ["card_id"], "tx_date", "notice")
        .filter("notice.blocks")
        .select(
            "tx_id",
            "card_id",
            "amount",
            "tx_date",
            "notice.update_id",
            "notice.changed_at",
        )
    )


def find_ever_blocked_cards(
    known_cards: DataFrame, notices: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return known card ids blocked by any notice, the only candidates for ``find_spend_while_blocked``."""
    blocking_notices = standardize(notices, codes, ("status",)).filter(
        col("status") == "BLOCKED"
    )
    return known_cards.join(
        blocking_notices.select("card_id").distinct(), "card_id", "left_semi"
    )
