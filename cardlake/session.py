"""Spark session setup with default settings tuned for the jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE use a shuffled hash join to avoid sorting the ledger when the build side's partitions fit in a task.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state has no TTL, so store it on disk instead of on the heap.
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "cardlake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override the defaults."""
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    active_conf = SparkContext.getOrCreate(conf).getConf()
    missing_defaults = {
        key: value
        for key, value in SQL_SETTINGS.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of the block.

    Threads sharing the session may overlap if they set the same value; the thread that changed it restores it.
    """
    previous_value = spark.conf.get(key, None)
    if previous_value != value:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)
