"""Streams over the raw transaction feed. None uses a watermark, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from cardlake.functions.columns import unpivot_columns, nan_as_null, total
from cardlake.operators.joins import stream_semi_join
from cardlake.quality import checks
from cardlake.quality.cleaning import typed_columns, with_rejection_reasons
from cardlake.rules.benefits import HIGH_USAGE_THRESHOLD, bronze_card_ids, monthly_usage
from cardlake.schemas import (
    BIGINT,
    CLEAN_FEED_SCHEMA,
    DATE,
    DELIVERED_FEED_SCHEMA,
    STRING,
    schema,
)
from cardlake.sources.scratch import materialize
from cardlake.sources.tables import StoredTable
from cardlake.streaming.base import (
    BATCH_ID_COLUMN,
    Stream,
    add_increments_idempotently,
    with_batch_id,
)


class CleanTransactionStream(Stream):
    """Writes valid rows to the typed table and quarantines invalid rows with their rejection reasons."""

    schema = DELIVERED_FEED_SCHEMA

    @property
    def transactions(self) -> StoredTable:
        """The rows that passed validation."""
        return self.batch_table("transactions", CLEAN_FEED_SCHEMA)

    @property
    def quarantine(self) -> StoredTable:
        """The rows that failed validation, with their rejection reasons."""
        return self.batch_table(
            "quarantine", schema(DELIVERED_FEED_SCHEMA, reasons=STRING)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        checked_df = materialize(
            with_rejection_reasons(batch_df, self.inputs.known_cards, self.as_of)
        )
        is_valid = col("reasons") == ""
        self.transactions.replace_partition(
            checked_df.filter(is_valid).select(*typed_columns()), batch_id
        )
        self.quarantine.replace_partition(checked_df.filter(~is_valid), batch_id)

    def result(self) -> DataFrame:
        return self.transactions.read().drop(BATCH_ID_COLUMN)


class QualityCountStream(Stream):
    """Maintains running counts for all data quality checks.

    The duplicate count is rows read minus first occurrences, with seen keys tracked in the state store.
    An aggregation is used instead of ``dropDuplicates`` so that duplicates are combined before the shuffle.
    Rows are stored as SHA-256 digests so that long free-text values do not inflate the state.
    """

    schema = DELIVERED_FEED_SCHEMA

    @property
    def counts(self) -> StoredTable:
        """The running counts, one row per check."""
        counts_schema = with_batch_id(schema(check_name=STRING, observed=BIGINT))
        return StoredTable(self.spark, f"{self.folder}/counts", counts_schema)

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
        normalized_df = nan_as_null(stream_df).withColumn("amount", col("amount") + 0.0)
        dedup_keys = {
            "duplicados": unhex(sha2(to_json(struct(*self.schema.names)), 256)),
            "duplicados_tx_id": col("tx_id").cast("string").cast("binary"),
        }
        # current_timestamp() is fixed per micro-batch, so a key is new if its min and max timestamps match.
        seen_keys_df = (
            normalized_df.select(
                unpivot_columns(dedup_keys, "check_name", "identity"),
                current_timestamp().alias("seen_at"),
            )
            .groupBy("check_name", "identity")
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        )
        return stream_df.unionByName(
            seen_keys_df.filter("is_new").select("check_name"), allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_feed_row = col("check_name").isNull()
        duplicate_counts = {
            check: count_if(is_feed_row) - count_if(col("check_name") == check)
            for check in ("duplicados", "duplicados_tx_id")
        }
        increments_df = checks.row_check_counts(
            batch_df.filter(is_feed_row), self.inputs.known_cards, self.as_of
        )
        increments_df = increments_df.union(
            batch_df.select(unpivot_columns(duplicate_counts, "check_name", "observed"))
        )
        self.counts.replace(
            add_increments_idempotently(
                self.counts.read(), increments_df, ["check_name"], batch_id
            )
        )

    def result(self) -> DataFrame:
        check_names = lit([checks.ROWS_READ, *checks.CHECKS])
        all_checks_df = self.spark.range(1).select(
            explode(check_names).alias("check_name")
        )
        counts_df = self.counts.read().unionByName(
            all_checks_df, allowMissingColumns=True
        )
        return counts_df.groupBy("check_name").agg(total("observed").alias("observed"))


class HighUsageAlertStream(Stream):
    """Emits one alert per bronze card and month, in the micro-batch where usage first exceeds the threshold."""

    schema = DELIVERED_FEED_SCHEMA

    @property
    def alerts(self) -> StoredTable:
        """The alerts, partitioned by the micro-batch that emitted them."""
        return self.batch_table("alerts", schema(card_id=STRING, month=DATE))

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        bronze_cards_df = materialize(
            bronze_card_ids(self.inputs.processor_cards), lasting=True
        )
        return monthly_usage(
            stream_semi_join(stream_df, bronze_cards_df, "card_id", spread_by="tx_id"),
            self.as_of,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        over_threshold_df = materialize(
            batch_df.filter(col("tx_mes") > HIGH_USAGE_THRESHOLD)
        )
        existing_alerts_df = self.alerts.read().filter(col(BATCH_ID_COLUMN) < batch_id)
        self.alerts.replace_partition(
            over_threshold_df.join(
                existing_alerts_df, ["card_id", "month"], "left_anti"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop(BATCH_ID_COLUMN)
