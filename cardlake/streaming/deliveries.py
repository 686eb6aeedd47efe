"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType, TimestampType

from cardlake.deliveries.landing import (
    extract_delivery_path,
    extract_file_id,
    read_lines,
    require_unique_file_id,
)
from cardlake.deliveries.parsing import parse_records
from cardlake.schemas import (
    BIGINT,
    DELIVERED_FEED_SCHEMA,
    FEED_LINES_SCHEMA,
    STRING,
    schema,
)
from cardlake.sources.scratch import materialize
from cardlake.sources.tables import StoredTable
from cardlake.streaming.base import BATCH_ID_COLUMN, Stream


class CsvDeliveryStream(Stream):
    """Ingests each CSV file exactly once, using its own header. Files must be fully written when they land.

    Each micro-batch contains only the paths of a bounded number of new files. Their contents are then
    loaded with a batch read, so a large file is split across many tasks.
    """

    schema = schema(
        path=STRING,
        modificationTime=TimestampType(),
        length=BIGINT,
        content=BinaryType(),
    )

    @property
    def headers(self) -> StoredTable:
        """The header line and path of every ingested file."""
        return self.batch_table("headers", schema(FEED_LINES_SCHEMA, path=STRING))

    @property
    def records(self) -> StoredTable:
        """The well-formed records, typed but not yet cleaned."""
        return self.batch_table(
            "records", schema(DELIVERED_FEED_SCHEMA, file_id=BIGINT, line_no=BIGINT)
        )

    @property
    def quarantine(self) -> StoredTable:
        """The raw text of the malformed records."""
        return self.batch_table("quarantine", FEED_LINES_SCHEMA)

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        file_reader = (
            reader.format("binaryFile")
            .schema(self.schema)
            .option("recursiveFileLookup", True)
        )
        return file_reader.load(landing_dir).select("path")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_files_df = batch_df.select(
            extract_file_id(col("path")).alias("file_id"),
            extract_delivery_path(col("path")).alias("path"),
        )
        ingested_files_df = self.headers.read().filter(col(BATCH_ID_COLUMN) < batch_id)
        all_files_df = materialize(
            incoming_files_df.unionByName(ingested_files_df, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                F.min("path").alias("path"),
                F.max("path").alias("other"),
                F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN),
            )
            .select(
                require_unique_file_id(col("path"), col("other")).alias("file_id"),
                "path",
                BATCH_ID_COLUMN,
            )
        )
        new_files_df = all_files_df.filter(col(BATCH_ID_COLUMN).isNull()).drop(
            BATCH_ID_COLUMN
        )
        paths = [row["path"] for row in new_files_df.collect()]
        if not paths:
            return
        lines_df = read_lines(self.spark, paths)
        records_df = materialize(parse_records(lines_df))
        self.records.replace_partition(records_df.filter(~col("malformed")), batch_id)
        self.quarantine.replace_partition(records_df.filter("malformed"), batch_id)
        self.headers.replace_partition(
            lines_df.filter(col("line_no") == 1).join(new_files_df, "file_id"), batch_id
        )

    def result(self) -> DataFrame:
        records_by_file = self.records.read().groupBy("file_id")
        stored_totals_df = records_by_file.agg(
            count("*").alias("stored_rows"), F.sum("amount").alias("total_amount")
        )
        malformed_counts_df = (
            self.quarantine.read()
            .groupBy("file_id")
            .agg(count("*").alias("malformed_rows"))
        )
        return (
            self.headers.read()
            .join(stored_totals_df, "file_id", "left")
            .join(malformed_counts_df, "file_id", "left")
            .fillna(0, subset=["stored_rows", "malformed_rows"])
            .select("file_id", "stored_rows", "malformed_rows", "total_amount")
        )
