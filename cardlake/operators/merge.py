"""Key-based upserts and deletes for stored tables."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from cardlake import schemas
from cardlake.operators.joins import lookup_join
from cardlake.sources import files
from cardlake.sources.publishing import PUBLISH_MARKER_PREFIX, get_published_folder
from cardlake.sources.scratch import materialize
from cardlake.sources.tables import StoredTable

LOAD_NUMBER_COLUMN = "load_number"


def latest_per_key(
    df: DataFrame, keys: list[str], version_cols: list[str]
) -> DataFrame:
    """Return the highest-version row for each key. Using an aggregate reduces hot keys map-side."""
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def split_into_loads(
    df: DataFrame, arrival_col: str, num_loads: int
) -> list[DataFrame]:
    """Split rows into up to ``num_loads`` equal-width ranges of an integer column. Nulls go in the first load."""
    if num_loads < 1:
        raise ValueError("at least one load is needed")
    first, last = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if first is None:
        return [df]
    boundaries = sorted(
        {
            first + (last + 1 - first) * index // num_loads
            for index in range(num_loads + 1)
        }
    )
    range_filters = [
        col(arrival_col).between(start, end - 1) for start, end in pairwise(boundaries)
    ]
    return [
        df.filter(range_filters[0] | col(arrival_col).isNull()),
        *map(df.filter, range_filters[1:]),
    ]


class KeyedTable:
    """A merge-on-read table whose upsert and delete cost depends on the size of the change, not of the table.

    Each load is a separate partition holding the new rows and a marker row for each changed key. Reads resolve
    each key to its rows in the latest load that changed it. ``compact`` merges the loads into partition 0.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: list[str]
    ):
        self.keys = keys
        self._columns = schema.names
        storage_schema = schemas.schema(
            schema, is_marker=schemas.BOOLEAN, **{LOAD_NUMBER_COLUMN: schemas.BIGINT}
        )
        self._table = StoredTable(spark, path, storage_schema, LOAD_NUMBER_COLUMN)
        if any(
            not name.startswith(f"{LOAD_NUMBER_COLUMN}=")
            for name in files.glob_paths(
                spark, get_published_folder(spark, path), "*=*"
            )
        ):
            raise ValueError(f"{path} holds a table that is not stored by load")

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return the current snapshot. Only keys changed since the last compaction are aggregated."""
        base = self._table.read([0])
        changes = self._table.read(self._loads())
        latest_loads = (
            changes.filter("is_marker")
            .groupBy(*self.keys)
            .agg(F.max(LOAD_NUMBER_COLUMN).alias(LOAD_NUMBER_COLUMN))
        )
        current = changes.filter(~col("is_marker")).join(
            latest_loads, [*self.keys, LOAD_NUMBER_COLUMN], "left_semi"
        )
        return (
            lookup_join(base, latest_loads, self.keys, "left_anti")
            .unionByName(current)
            .select(*self._columns)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._table.replace(
            df.withColumns({"is_marker": lit(False), LOAD_NUMBER_COLUMN: lit(0)})
        )

    def newer(self, changes: DataFrame, version_cols: list[str]) -> DataFrame:
        """Return each key's latest change, unless the table's history has the same or a later version."""
        latest = materialize(latest_per_key(changes, self.keys, version_cols))
        if not self.exists():
            return latest
        history = self._table.read([0, *self._loads()]).filter(~col("is_marker"))
        matched_history = lookup_join(history, latest, self.keys, "left_semi")
        stored_versions = matched_history.groupBy(*self.keys).agg(
            F.max(struct(*version_cols)).alias("_held")
        )
        is_newer = col("_held").isNull() | (struct(*version_cols) > col("_held"))
        return materialize(
            latest.join(stored_versions, self.keys, "left")
            .filter(is_newer)
            .drop("_held")
        )

    def upsert(self, changed_keys: DataFrame, new_rows: DataFrame) -> None:
        """Replace the stored rows for the non-null ``changed_keys`` with ``new_rows``, which must have no other keys."""
        if not changed_keys.isEmpty():
            markers = changed_keys.select(*self.keys, lit(True).alias("is_marker"))
            load_df = new_rows.withColumn("is_marker", lit(False)).unionByName(
                markers, allowMissingColumns=True
            )
            load_number = max(self._loads(), default=0) + 1
            self._table.replace_partition(load_df.hint("rebalance"), load_number)
            files.touch(
                self._table.spark,
                f"{self._folder()}/{LOAD_NUMBER_COLUMN}={load_number}/{PUBLISH_MARKER_PREFIX}{load_number}",
            )

    def compact(self, min_loads: int = 8, min_share: float = 0.25) -> None:
        """Rewrite the table if it has at least ``min_loads`` loads making up at least ``min_share`` of its bytes."""
        spark, folder = self._table.spark, self._folder()
        if len(loads := self._loads()) >= min_loads:
            load_bytes = sum(
                files.size(spark, f"{folder}/{LOAD_NUMBER_COLUMN}={load}")
                for load in loads
            )
            if load_bytes >= min_share * files.size(spark, folder):
                self.replace(self.read())

    def _loads(self) -> list[int]:
        """List the loads committed since the last compaction. An interrupted load is overwritten by the next."""
        markers = files.glob_paths(
            self._table.spark,
            self._folder(),
            f"{LOAD_NUMBER_COLUMN}=*/{PUBLISH_MARKER_PREFIX}*",
        )
        return [int(marker.rpartition(PUBLISH_MARKER_PREFIX)[2]) for marker in markers]

    def _folder(self) -> str:
        return get_published_folder(self._table.spark, self._table.path)
