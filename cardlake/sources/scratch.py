"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cardlake.session import setting
from cardlake.sources.files import resolve_hadoop_path

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("own_steps", default=None)
_retained_paths: ContextVar[list[str] | None] = ContextVar(
    "lasting_steps", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cardlake-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the checkpoint folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_folder(spark).rstrip('/')}/cardlake-{app_id}/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path for the job's outputs."""
    return output_dir or new_scratch_folder(spark, "output")


def materialize(
    df: DataFrame, lasting: bool = False, buckets: tuple[int, str] | None = None
) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it preserves
    column pruning and gives downstream joins accurate size statistics. The shuffle files are not needed
    afterwards, so Spark deletes them immediately instead of waiting for garbage collection.

    ``lasting`` retains the result for later use: only a ``temporary_steps`` block with ``final=True`` deletes it.
    ``buckets`` is a (bucket count, column) pair that allows later grouping by that column without a shuffle.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, "step")
    with setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
        materialized_df = (
            _materialize_bucketed(df, path, *buckets)
            if buckets
            else _materialize_parquet(df, path)
        )
    if (
        cleanup_paths := (_retained_paths if lasting else _scoped_paths).get()
    ) is not None:
        cleanup_paths.append(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _delete_folder(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def temporary_steps(spark: SparkSession, final: bool = False) -> Iterator[None]:
    """On exit, delete only the folders that ``materialize`` created inside this block.

    DataFrames built in the block must be written or consumed before it exits. A ``final`` block spans a whole job.
    """
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    retained_token = _retained_paths.set(paths if final else _retained_paths.get())
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        _retained_paths.reset(retained_token)
        for path in paths:
            _delete_folder(spark, path)


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _materialize_bucketed(
    df: DataFrame, path: str, num_buckets: int, column: str
) -> DataFrame:
    """Materialize through an external table, because Spark keeps bucketing metadata only in the catalog.

    The returned DataFrame and its files remain usable after the table is dropped.
    """
    spark = df.sparkSession
    table_name = f"cardlake_step_{uuid4().hex}"
    df.write.bucketBy(num_buckets, column).saveAsTable(
        table_name, format="parquet", mode="errorifexists", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_folder)
    file_system.delete(hadoop_path, True)
