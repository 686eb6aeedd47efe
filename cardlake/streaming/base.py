"""Shared source, checkpoint and micro-batch handling for all streams."""

import logging
from abc import ABC, abstractmethod
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from cardlake import schemas
from cardlake.defaults import BUSINESS_DATE
from cardlake.session import SQL_SETTINGS, STATE_STORE_PROVIDER_KEY, setting
from cardlake.sources.inputs import Inputs
from cardlake.sources.scratch import temporary_steps
from cardlake.sources.tables import StoredTable

log = logging.getLogger(__name__)

BATCH_ID_COLUMN = "batch_id"


class Stream(ABC):
    """Base class for a stream that stores its tables and checkpoint in one folder.

    On restart, Spark replays the uncommitted micro-batch with the same id and rows. Every
    ``write_batch`` is idempotent, so no row is lost or double-counted.
    Joins run in ``write_batch``, where hot keys can be salted, unless joining earlier reduces state size.
    """

    schema: ClassVar[StructType]

    def __init__(self, inputs: Inputs, folder: str, as_of: date = BUSINESS_DATE):
        self.spark = inputs.spark
        self.inputs = inputs
        self.folder = folder
        self.as_of = as_of

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Return the streaming source. Defaults to Parquet files with the declared schema."""
        return reader.schema(self.schema).parquet(landing_dir)

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that need Spark's state store. No-op by default."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``with_state`` output to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the stream's main table."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start a query on a stream with the declared schema. ``trigger`` is passed to ``writeStream.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps(self.spark):
                self.write_batch(batch_df, batch_id)
            log.info("wrote micro-batch %d to %s", batch_id, self.folder)

        writer = (
            self.with_state(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        # Default to a disk-backed state store unless the session already configures a provider.
        with setting(
            self.spark,
            STATE_STORE_PROVIDER_KEY,
            self.spark.conf.get(
                STATE_STORE_PROVIDER_KEY, SQL_SETTINGS[STATE_STORE_PROVIDER_KEY]
            ),
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
        """Process the files that have landed since the last call, stop, and return ``result``."""
        # Raise maxFileAge so Spark does not skip late-arriving files with an old modification time.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        self.start(
            self.source(reader, landing_dir), availableNow=True
        ).awaitTermination()
        return self.result()

    def batch_table(self, name: str, schema: StructType) -> StoredTable:
        """Return a table partitioned by batch id, so a replayed micro-batch overwrites its own partition."""
        return StoredTable(
            self.spark, f"{self.folder}/{name}", with_batch_id(schema), BATCH_ID_COLUMN
        )


def with_batch_id(schema: StructType) -> StructType:
    """Return the schema with the micro-batch id column appended."""
    return schemas.schema(schema, **{BATCH_ID_COLUMN: schemas.BIGINT})


def add_increments_idempotently(
    totals_df: DataFrame, increments_df: DataFrame, keys: list[str], batch_id: int
) -> DataFrame:
    """Add a micro-batch's increments to the stored totals, skipping totals that already include that batch."""
    is_stored = col(BATCH_ID_COLUMN).isNotNull()
    already_applied = F.max(BATCH_ID_COLUMN) >= batch_id
    sum_exprs = [
        when(already_applied, F.sum(when(is_stored, col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in increments_df.columns
        if name not in keys
    ]
    combined_df = totals_df.unionByName(increments_df, allowMissingColumns=True)
    return combined_df.groupBy(*keys).agg(
        *sum_exprs,
        greatest(F.max(BATCH_ID_COLUMN), lit(batch_id)).alias(BATCH_ID_COLUMN),
    )
