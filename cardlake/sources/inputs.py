"""Load the source tables from a data folder."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake import schemas
from cardlake.sources import files
from cardlake.sources.card_feeds import (
    build_code_lookup,
    known_card_ids,
    union_processor_feeds,
)
from cardlake.sources.conform import conform_to_schema, empty_frame
from cardlake.sources.text_files import COMMON_NULL_TOKENS, read_csv

PROCESSORS = ("A", "B")


class Inputs:
    """Reads ``<folder>/<table>.parquet``, falling back to ``<folder>/<table>.csv`` with a header.

    Either may be a file or a folder of part files. Tables are loaded lazily and cast to their declared
    schemas. A missing declared column raises an error.
    """

    def __init__(
        self, spark: SparkSession, folder: str, processors: tuple[str, ...] = PROCESSORS
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.processors = processors

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer."""
        return self._read(["customers"], schemas.CUSTOMERS_SCHEMA)

    @cached_property
    def cards(self) -> DataFrame:
        """One row per issuer card."""
        return self._read(["cards"], schemas.CARDS_SCHEMA)

    @cached_property
    def ledger(self) -> DataFrame:
        """Issuer card transactions. Rows with the same tx_id are exact duplicates."""
        return self._read(["card_transactions", "transactions"], schemas.LEDGER_SCHEMA)

    @cached_property
    def feed(self) -> DataFrame:
        """Unvalidated processor card transactions, including any undocumented source columns."""
        return self._read(
            ["transactions_anomalies"],
            schemas.FEED_SCHEMA,
            COMMON_NULL_TOKENS,
            keep_others=True,
        )

    @cached_property
    def feed_lines(self) -> DataFrame:
        """Unparsed CSV files of the feed, one row per line."""
        return self._read(["feed_lines"], schemas.FEED_LINES_SCHEMA)

    @cached_property
    def notices(self) -> DataFrame:
        """Card change events sent by the processors since their extracts were taken."""
        return self._read(["processor_card_updates"], schemas.CARD_NOTICES_SCHEMA)

    @cached_property
    def codes(self) -> DataFrame:
        """Raw codes and their standard values, by attribute and processor."""
        table_names = ["equivalence_table_extended", "equivalence_table"]
        return build_code_lookup(
            self._read(table_names, schemas.build_equivalences_schema(self.processors))
        )

    @cached_property
    def tariffs(self) -> DataFrame:
        """Prices by processor and raw card type."""
        return self._read(["financial_rules"], schemas.TARIFFS_SCHEMA)

    @cached_property
    def benefit_terms(self) -> DataFrame:
        """Prices under each benefit, by processor and raw card type. Empty if the table does not exist."""
        try:
            return self._read(["benefit_terms"], schemas.BENEFIT_TERMS_SCHEMA)
        except FileNotFoundError:
            return empty_frame(self.spark, schemas.BENEFIT_TERMS_SCHEMA)

    @cached_property
    def product_rules(self) -> DataFrame:
        """Reclassification rules; a lower rule_id takes precedence."""
        return self._read(["product_rules"], schemas.PRODUCT_RULES_SCHEMA)

    def card_feed(self, processor: str) -> DataFrame:
        """Read a processor's card extract with its source column names, including issue_date if present."""
        table_name = f"cards_processor_{processor.lower()}"
        required_schema = schemas.card_feed(processor)
        feed = self._read([table_name], required_schema, keep_others=True)
        optional_columns = (
            {"issue_date": schemas.DATE} if "issue_date" in feed.columns else {}
        )
        return conform_to_schema(
            feed, schemas.schema(required_schema, **optional_columns), table_name
        )

    @cached_property
    def card_feeds(self) -> dict[str, DataFrame]:
        """Card extracts keyed by processor ID."""
        return {processor: self.card_feed(processor) for processor in self.processors}

    @cached_property
    def processor_cards(self) -> DataFrame:
        """The union of all card extracts, with canonical column names."""
        return union_processor_feeds(self.card_feeds)

    @cached_property
    def known_cards(self) -> DataFrame:
        """Distinct non-null card IDs across all processors."""
        return known_card_ids(self.processor_cards)

    def _read(
        self,
        table_names: list[str],
        schema: StructType,
        null_tokens: Sequence[str] = (),
        keep_others: bool = False,
    ) -> DataFrame:
        for stem in (f"{self.folder}/{name}" for name in table_names):
            if files.exists(self.spark, path := f"{stem}.parquet"):
                return conform_to_schema(
                    self.spark.read.parquet(path), schema, path, keep_others
                )
            if files.exists(self.spark, path := f"{stem}.csv"):
                return read_csv(self.spark, path, schema, null_tokens, keep_others)
        raise FileNotFoundError(
            f"{self.folder} holds neither {table_names[0]}.parquet nor {table_names[0]}.csv"
        )
