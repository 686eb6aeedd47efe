"""Skew-tolerant pairwise comparison of rows that share a bucket.

A normal bucket is a single tile. An oversized bucket is split into chunks, and every pair of chunks becomes a tile,
so each pair of its rows is compared in exactly one tile and no task holds more than two of its chunks.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from cardlake.llm.arrays import find_run_starts
from cardlake.operators.joins import lookup_join
from cardlake.sources.scratch import materialize

EDGE_SCHEMA = "node long, other long"


def assign_tiles(
    df: DataFrame, chunk_rows: int, settled: str | None = None
) -> DataFrame:
    """Add ``tile`` and ``side`` to rows with ``bucket`` and ``node`` columns, replicating rows as needed.

    ``side`` is 0 in a single-chunk tile, and -1 or 1 in a two-chunk tile. ``settled`` names a boolean column flagging
    rows in a bucket that need not be compared with each other; their chunks are only paired with unflagged chunks.
    """
    is_settled = col(settled) if settled else lit(False)
    skewed_buckets_df = (
        df.groupBy("bucket")
        .agg(
            count_if(~is_settled).alias("_open"), count_if(is_settled).alias("_settled")
        )
        .filter(col("_open") + col("_settled") > chunk_rows)
        .withColumns(
            {name: ceil(col(name) / chunk_rows) for name in ("_open", "_settled")}
        )
    )
    num_open_chunks = col("_open")
    num_settled_chunks = col("_settled")
    node_hash = xxhash64("node")
    chunk_id = when(
        is_settled, num_open_chunks + pmod(node_hash, num_settled_chunks)
    ).otherwise(pmod(node_hash, num_open_chunks))
    replication_factor = when(is_settled, num_open_chunks).otherwise(
        num_open_chunks + num_settled_chunks
    )
    return (
        lookup_join(df, materialize(skewed_buckets_df), ["bucket"], "left")
        .withColumns(
            {
                "_chunk": coalesce(chunk_id, lit(0)),
                "_partners": coalesce(replication_factor, lit(1)),
            }
        )
        .filter(col("_partners") > 0)
        .withColumn("_other", explode(sequence(lit(0), col("_partners") - 1)))
        .select(
            *df.columns,
            xxhash64(
                "bucket", least("_chunk", "_other"), greatest("_chunk", "_other")
            ).alias("tile"),
            signum(col("_chunk") - col("_other")).cast("byte").alias("side"),
        )
    )


def map_tiles(
    tiles_df: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches that are sorted by ``tile`` and contain only complete tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*buffered, batch])
            last_tile_start = find_run_starts(rows["tile"].to_numpy())[-1]
            buffered = [rows[last_tile_start:]]
            if last_tile_start:
                yield from compare(rows[:last_tile_start])
        for rows in buffered:
            yield from compare(rows)

    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def build_edge_batch(src_nodes: np.ndarray, dst_nodes: np.ndarray) -> pa.RecordBatch:
    """Build a record batch of edges with ``EDGE_SCHEMA``, excluding self-loops."""
    not_self_loop = src_nodes != dst_nodes
    return pa.record_batch(
        {"node": src_nodes[not_self_loop], "other": dst_nodes[not_self_loop]}
    )
