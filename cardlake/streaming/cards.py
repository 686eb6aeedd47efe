"""Change data capture (CDC) stream over the card processors' change notices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cardlake.integration.changes import (
    CARD_STATE_COLUMNS,
    CHANGE_ORDER_COLUMNS,
    select_timestamped_changes,
)
from cardlake.integration.master import CARD_KEY
from cardlake.operators.merge import KeyedTable, latest_per_key
from cardlake.schemas import CARD_NOTICES_SCHEMA
from cardlake.sources.inputs import Inputs
from cardlake.sources.scratch import materialize
from cardlake.streaming.base import Stream


class CardStateStream(Stream):
    """Maintains the current state of every card with a change notice, excluding removed cards.

    The state store holds each card's latest notice, including tombstones. An older notice that arrives
    out of order therefore has no effect, even after the card has been deleted from the table.
    """

    schema = CARD_NOTICES_SCHEMA

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        table_schema = StructType(
            [
                CARD_NOTICES_SCHEMA[name]
                for name in (*CARD_KEY, *CARD_STATE_COLUMNS, *CHANGE_ORDER_COLUMNS)
            ]
        )
        self.cards = KeyedTable(self.spark, f"{folder}/cards", table_schema, CARD_KEY)

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        return latest_per_key(
            select_timestamped_changes(stream_df), CARD_KEY, CHANGE_ORDER_COLUMNS
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize(batch_df)
        self.cards.upsert(latest_df, latest_df.filter(~col("removed")))
        self.cards.compact()

    def result(self) -> DataFrame:
        return self.cards.read()
