"""Delivery loaders: file-level loads with a quality gate, and upserts by transaction id."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from cardlake.deliveries.parsing import headers, parse_records
from cardlake.operators.joins import lookup_join
from cardlake.operators.merge import KeyedTable
from cardlake.operators.sizing import with_accurate_size
from cardlake.quality.cleaning import flag_known_cards, rejection_reasons, typed_columns
from cardlake.schemas import (
    BIGINT,
    BOOLEAN,
    CLEAN_FEED_SCHEMA,
    FEED_SCHEMA,
    FEED_LINES_SCHEMA,
    STRING,
    schema,
)
from cardlake.sources.scratch import materialize
from cardlake.sources.tables import StoredTable

VALIDATION_RESULTS_SCHEMA = schema(
    file_id=BIGINT, records=BIGINT, clean_records=BIGINT, accepted=BOOLEAN
)
QUARANTINED_LINES_SCHEMA = schema(FEED_LINES_SCHEMA, reasons=STRING)


class QualityGatedLoader:
    """Loads clean records from files that pass validation and quarantines rejected files in full.

    A file's first validation result is final, and processed files are skipped before parsing. Loads are
    therefore idempotent: rerunning or resuming one writes only the missing data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.verdicts = StoredTable(
            spark, f"{folder}/verdicts", VALIDATION_RESULTS_SCHEMA
        )
        self.transactions = StoredTable(
            spark,
            f"{folder}/transactions",
            schema(CLEAN_FEED_SCHEMA, file_id=BIGINT),
            "file_id",
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", QUARANTINED_LINES_SCHEMA, "file_id"
        )

    def load(
        self,
        lines: DataFrame,
        known_cards: DataFrame,
        as_of: date,
        min_clean_ratio: float = 0.9,
    ) -> None:
        """Validate unprocessed files, store the results, and load or quarantine every record."""
        lines = lookup_join(
            lines, with_accurate_size(self._finished_files()), ["file_id"], "left_anti"
        )
        reasons = when(col("malformed"), "malformed_record").otherwise(
            rejection_reasons(as_of)
        )
        flagged = flag_known_cards(materialize(parse_records(lines)), known_cards)
        records = materialize(
            flagged.select(*lines.columns, *typed_columns(), reasons.alias("reasons"))
        )
        is_clean = col("reasons") == ""

        counts = records.groupBy("file_id").agg(
            count("*").alias("records"), count_if(is_clean).alias("clean_records")
        )
        meets_threshold = col("clean_records") >= col("records") * lit(
            Decimal(str(min_clean_ratio))
        )
        new_files = (
            headers(lines)
            .join(self.verdicts.read(), "file_id", "left_anti")
            .join(counts, "file_id", "left")
        )
        self.verdicts.append(
            new_files.fillna(0).withColumn(
                "accepted", (col("records") > 0) & meets_threshold
            )
        )

        validated = lookup_join(
            records, self.verdicts.read().select("file_id", "accepted"), ["file_id"]
        )
        is_loadable = is_clean & col("accepted")
        self.quarantine.replace_partitions(
            validated.filter(~is_loadable).replace(
                "", "refused_file", subset=["reasons"]
            )
        )
        self.transactions.replace_partitions(validated.filter(is_loadable))

    def summary(self) -> DataFrame:
        """Return the validation result and loaded row count for each file."""
        loaded_counts = (
            self.transactions.read()
            .groupBy("file_id")
            .agg(count("*").alias("rows_loaded"))
        )
        return self.verdicts.read().join(loaded_counts, "file_id", "left").fillna(0)

    def _finished_files(self) -> DataFrame:
        """Return processed file ids: accepted files in ``transactions`` (written last) and rejected files in quarantine."""
        loaded, quarantined = (
            table.read().select("file_id").distinct()
            for table in (self.transactions, self.quarantine)
        )
        return loaded.union(
            quarantined.join(
                self.verdicts.read().filter(~col("accepted")), "file_id", "left_semi"
            )
        )


class DeliveryUpsertTable:
    """Stores the latest record for each transaction id, ordered by file id and then line number.

    Each row keeps its source file and line, so merges are idempotent and independent of batching and order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table_schema = schema(FEED_SCHEMA, file_id=BIGINT, line_no=BIGINT)
        self.transactions = KeyedTable(
            spark, f"{folder}/transactions", table_schema, ["tx_id"]
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", QUARANTINED_LINES_SCHEMA, "file_id"
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the records of complete files, quarantining records that are malformed or have no id."""
        records = materialize(parse_records(lines))
        reasons = when(col("malformed"), "malformed_record").otherwise("missing_tx_id")
        self.quarantine.replace_partitions(
            records.filter(col("tx_id").isNull()).withColumn("reasons", reasons)
        )
        valid_records = records.dropna(subset=["tx_id"]).select(
            *FEED_SCHEMA.names, "file_id", "line_no"
        )
        changes = self.transactions.newer(valid_records, ["file_id", "line_no"])
        self.transactions.upsert(changes, changes)
