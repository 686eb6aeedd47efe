"""Hadoop file system operations that Spark's readers and writers do not expose."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches everything a Spark write creates: part files, partition folders, model folders, slots, markers and checksums.
SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+-.*|\w+=.*|metadata|stages|blue|green|_(SUCCESS|temporary|published_\d+)|\.(spark-staging-.*|.*\.crc)"
)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to ``folder``."""
    if re.search(r"[*?\[\]{}\\]", folder):
        raise ValueError(
            f"{folder} cannot hold a table, because Spark would read its name as a pattern"
        )
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    paths = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder, which must exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, which must not exist yet."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path contains anything other than the output of a previous write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    # Fetch the listing from the JVM as one string; a Py4J call per part file would be slow for large tables.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (line.rpartition("/")[2] for line in listing.splitlines())
    unexpected_name = next(
        (name for name in names if not SPARK_OUTPUT_PATTERN.fullmatch(name)), None
    )
    if unexpected_name is not None:
        raise FileExistsError(
            f"{path} is not an earlier output and is not replaced: it holds {unexpected_name}"
        )
