"""Parquet tables that support safe overwrites and partition-level updates."""

import logging
import posixpath
import secrets
from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, spark_partition_id
from pyspark.sql.types import StructType

from cardlake.session import setting
from cardlake.sources import files
from cardlake.sources.conform import conform_to_schema, empty_frame
from cardlake.sources.publishing import get_published_folder, publish

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with a declared schema, an optional partition column and clustering columns.

    ``replace`` uses ``publish``, so a failed or interrupted write leaves the previous version intact.
    Other writes modify the published folder through Spark's own commit protocol. A table supports one
    writer at a time, and its partition column must hold numbers or dates.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    small_partitions: bool = False

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return files.exists(self.spark, get_published_folder(self.spark, self.path))

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet.

        If ``partitions`` is given, only files in those partitions are listed and read.
        """
        folder = get_published_folder(self.spark, self.path)
        if partitions is None:
            return self._scan(
                folder, [folder] if files.exists(self.spark, folder) else []
            )
        requested_paths = {
            f"{folder}/{self._folder_name(partition)}" for partition in partitions
        }
        return self._scan(folder, requested_paths & self._partition_folders(folder))

    def stored_partitions(self) -> list[str]:
        """Return the non-null values of the existing partition folders, as strings."""
        names = files.glob_paths(
            self.spark,
            get_published_folder(self.spark, self.path),
            f"{self.partition_by}=*",
        )
        return sorted({name.partition("=")[2] for name in names} - {NULL_PARTITION})

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        writer = (
            self._writer(self._arrange(df))
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        publish(self.spark, self.path, writer.parquet)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files without modifying existing ones."""
        # With the default attempt ID, the commit would include task files left behind by a killed writer.
        options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)}
        self._writer(self._arrange(df)).options(**options).parquet(
            get_published_folder(self.spark, self.path), "append"
        )

    def replace_partitions(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``partitions``."""
        self.recover()
        observation = Observation()
        # Compare as strings because observed dates are converted to Python through the Julian calendar.
        partition_value = coalesce(
            col(self.partition_by).cast("string"), lit(NULL_PARTITION)
        )
        self._swap_in(
            self._arrange(df).observe(
                observation, collect_set(partition_value).alias("values")
            )
        )
        written_folders = set(map(self._folder_name, observation.get["values"]))
        for partition in partitions:
            if self._folder_name(partition) not in written_folders:
                self.replace_partition(empty_frame(self.spark, self.schema), partition)

    def replace_partition(self, df: DataFrame, partition: object) -> None:
        """Overwrite a single partition with ``df``."""
        folder = f"{get_published_folder(self.spark, self.path)}/{self._folder_name(partition)}"
        data_schema = StructType(
            [field for field in self.schema if field.name != self.partition_by]
        )
        files.require_replaceable(self.spark, folder)
        conform_to_schema(df, data_schema, self.path).write.parquet(folder, "overwrite")

    def recover(self) -> None:
        """Complete a ``replace_partitions`` call whose application was killed during the partition swap.

        At that point all new partitions are fully written to Spark's staging folder, and any still there have
        not been moved into the table. Writers call this before reading the table to merge changes into it.
        """
        folder = get_published_folder(self.spark, self.path)
        for marker in files.glob_paths(self.spark, folder, ".spark-staging-*/_SUCCESS"):
            staging_folder = f"{folder}/{posixpath.dirname(marker)}"
            if not files.exists(self.spark, f"{staging_folder}/_recovered"):
                log.warning("completing an interrupted write to %s", self.path)
                self._swap_in(
                    self._scan(staging_folder, self._partition_folders(staging_folder))
                )
                files.touch(self.spark, f"{staging_folder}/_recovered")

    def _partition_folders(self, folder: str) -> set[str]:
        return {
            f"{folder}/{name}"
            for name in files.glob_paths(self.spark, folder, f"{self.partition_by}=*")
        }

    def _scan(self, folder: str, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", folder)
        with _limit_listing_parallelism(self.spark):
            return conform_to_schema(reader.parquet(*paths), self.schema, self.path)

    def _swap_in(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(get_published_folder(self.spark, self.path), "overwrite")

    def _folder_name(self, partition: object) -> str:
        return (
            f"{self.partition_by}={NULL_PARTITION if partition is None else partition}"
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition so that each file covers a narrow range of the layout columns, enabling data skipping.

        The input partition ID is the last range key, so a day or cluster too large for one task is split.
        Small partitions get one file each; opening files then dominates the cost, so it is spread over all cores.
        """
        conformed_df = conform_to_schema(df, self.schema, self.path)
        layout_cols = [name for name in (self.partition_by, *self.cluster_by) if name]
        if self.small_partitions:
            return conformed_df.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition_by
            )
        if self.cluster_by:
            return conformed_df.repartitionByRange(
                *layout_cols, spark_partition_id()
            ).sortWithinPartitions(*layout_cols)
        return (
            conformed_df.hint("rebalance", *layout_cols)
            if layout_cols
            else conformed_df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.partitionBy(self.partition_by) if self.partition_by else df.write
        )


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, inferring its schema."""
    with _limit_listing_parallelism(spark):
        return spark.read.parquet(get_published_folder(spark, path))


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery tasks, because launching one per partition takes longer than the listing itself."""
    return setting(
        spark,
        LISTING_PARALLELISM_KEY,
        spark.conf.get(
            LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
        ),
    )
