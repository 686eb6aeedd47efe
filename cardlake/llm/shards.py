"""Sharded key lookups against a table that is too large to broadcast.

The table has one row per non-empty ``shard``, holding its keys as sorted ``hashes`` along with their ``weights``. Each
block of texts sends one request per shard with its distinct keys, so hot keys cost a shard no more than other keys.
Requests are joined to the shard's arrays, and responses are routed back to the block. Blocks are bucketed, so their
rows can be cogrouped with the responses without being shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cardlake.llm.arrays import (
    from_list_array,
    fast_mod,
    find_run_slices,
    to_list_array,
)
from cardlake.operators.sizing import estimate_source_bytes, get_skew_split_count
from cardlake.sources.scratch import materialize

MESSAGES = "block long, shard long, payload binary"
SHARD_ENTRIES = 250_000
# Requests and responses are larger than the compressed text, so large inputs run in waves that each free their files.
MAX_WAVES = 4
MIN_WAVE_BYTES = 2**25

WeightFunction = Callable[[np.ndarray], np.ndarray]


def split_into_waves(df: DataFrame, key: str, merged: int = 1) -> list[DataFrame]:
    """Split rows into waves by the hash of ``key``, reducing the default wave count by a factor of ``merged``."""
    num_waves = math.ceil(
        min(MAX_WAVES, max(estimate_source_bytes(df), 1) / MIN_WAVE_BYTES) / merged
    )
    return [
        df.filter(pmod(xxhash64(key), lit(num_waves)) == wave_id)
        for wave_id in range(num_waves)
    ]


def split_into_halves(blocks: DataFrame) -> list[DataFrame]:
    """Split materialized blocks in two to limit the peak disk usage of requests, without rereading the source text."""
    return [blocks.filter(pmod(xxhash64("block"), lit(2)) == half) for half in range(2)]


def compute_shard_count(entries: DataFrame, size: int) -> int:
    """Return the number of shards for ``size`` entries."""
    return max(
        get_skew_split_count(entries.sparkSession), math.ceil(size / SHARD_ENTRIES)
    )


def build_shard_table(entries: DataFrame, shard: Column) -> DataFrame:
    """Aggregate (``key``, ``weight``) rows into one row of key-sorted arrays per shard."""
    return (
        entries.groupBy(shard.alias("shard"))
        .agg(sort_array(collect_list(struct("key", "weight"))).alias("entries"))
        .select(
            "shard",
            col("entries.key").alias("hashes"),
            col("entries.weight").alias("weights"),
        )
    )


def compute_tasks_per_wave(spark: SparkSession, waves: int) -> int:
    """Return each wave's share of the session's tasks, increased up to the full count to keep all cores busy."""
    return min(
        get_skew_split_count(spark),
        max(
            math.ceil(get_skew_split_count(spark) / waves),
            spark.sparkContext.defaultParallelism,
        ),
    )


def store_blocks(blocks: DataFrame, waves: int = 1) -> DataFrame:
    """Materialize the rows bucketed by ``block``, so that grouping by it needs no shuffle.

    Each bucket becomes a Python task downstream, so the bucket count is divided among the ``waves``.
    """
    return materialize(
        blocks, buckets=(compute_tasks_per_wave(blocks.sparkSession, waves), "block")
    )


def build_lookup_requests(
    block: int, hashes: np.ndarray, shard_count: int
) -> pa.RecordBatch:
    """Build request ``MESSAGES`` for a block's sorted hashes, sharded by hash modulo ``shard_count``."""
    shard_indices = group_by_shard(hashes, shard_count)
    return build_messages(
        block,
        list(shard_indices),
        [
            pack_columns(np.diff(hashes[indices], prepend=0))
            for indices in shard_indices.values()
        ],
    )


def answer_hashes(question: np.ndarray, weigh: WeightFunction) -> list[np.ndarray]:
    """Look up the weights for a request from ``build_lookup_requests``. They arrive in ``compute_response_order``."""
    return [weigh(np.cumsum(question))]


def build_messages(
    block: int, shard_ids: list[int | None], payloads: list[bytes]
) -> pa.RecordBatch:
    """Build a record batch with the ``MESSAGES`` schema for one block."""
    columns = [
        np.full(len(shard_ids), block),
        pa.array(shard_ids, pa.int64()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["block", "shard", "payload"])


def map_answers(
    blocks: DataFrame,
    questions: DataFrame,
    table: DataFrame,
    reply: Callable[[np.ndarray, WeightFunction], list[np.ndarray]],
    receive: Callable[[int, pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Run the lookup requests and call ``receive`` with each block's id, rows and responses in shard order.

    ``blocks`` comes from ``store_blocks`` and holds the serialized rows in ``payload``. ``reply`` builds the response
    columns from an unpacked request and a function that looks up key weights in its shard (0 for missing keys).
    """

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _lookup_in_shards(batches, reply)

    def process_responses(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        decoded = [*map(unpack, responses.sort_by("shard")["payload"].to_pylist())] or [
            np.zeros(0, np.int64)
        ]
        return receive(
            block_rows["block"][0].as_py(),
            deserialize(block_rows["payload"][0].as_py()),
            np.hstack(decoded),
        )

    combined_df = questions.unionByName(table, allowMissingColumns=True).repartition(
        "shard"
    )
    responses_df = combined_df.sortWithinPartitions(
        "shard", asc_nulls_first("block")
    ).mapInArrow(process_requests, MESSAGES)
    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(process_responses, schema)
    )


def compute_response_order(hashes: np.ndarray, shard_count: int) -> np.ndarray:
    """Return the indices of a block's hashes in the order their weights appear in the responses."""
    return np.concatenate(
        [np.zeros(0, np.int64), *group_by_shard(hashes, shard_count).values()]
    )


def look_up(
    sorted_keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int
) -> np.ndarray:
    """Look up each key in ``wanted`` by binary search, returning ``default`` for missing keys."""
    # Sorted keys follow nearly the same search path, which saves more time than the sort costs.
    order = np.argsort(wanted)
    result = np.empty(len(wanted), values.dtype)
    result[order] = _lookup_sorted(sorted_keys, values, wanted[order], default)
    return result


def group_by_shard(hashes: np.ndarray, shard_count: int) -> dict[int, np.ndarray]:
    """Map each shard to the indices of its hashes, with both shards and indices in ascending order."""
    shard_ids = fast_mod(hashes, shard_count).astype(np.min_scalar_type(shard_count))
    order = np.argsort(shard_ids, kind="stable")
    return {
        int(shard_ids[order[run.start]]): order[run]
        for run in find_run_slices(shard_ids[order])
    }


def pack_rows(
    shard_ids: np.ndarray, keys: Sequence[np.ndarray], *value_columns: np.ndarray
) -> dict[int, bytes]:
    """Pack rows into one packet per shard. Rows must be sorted by shard, then by the non-negative ``keys``.

    A key is delta-encoded against the previous row as long as all preceding key columns are unchanged.
    """
    deltas = []
    same_prefix = shard_ids[1:] == shard_ids[:-1]
    for column in keys:
        deltas.append(column.astype(np.int64))
        deltas[-1][1:] -= column[:-1] * same_prefix
        same_prefix &= deltas[-1][1:] == 0
    return {
        int(shard_ids[run.start]): pack_columns(
            *(column[run] for column in (*deltas, *value_columns))
        )
        for run in find_run_slices(shard_ids)
    }


def decode_delta_keys(deltas: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Reconstruct the keys encoded by ``pack_rows`` from their unpacked deltas."""
    keys = []
    prefix_changed = np.zeros(len(deltas[0]), bool)
    for column in deltas:
        sums = np.cumsum(column)
        keys.append(
            sums - np.maximum.accumulate((sums - column) * prefix_changed)
            if keys
            else sums
        )
        prefix_changed |= column != 0
    return keys


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns one byte plane at a time, so that small values take little space.

    Each plane is entropy-coded separately. With a shared code table, the cost per value would rise as packets get
    shorter, which happens as the shard count grows.
    """
    header, planes = [len(columns)], []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8")
        # Zigzag-encode signed values, as sign extension would otherwise fill all the upper planes.
        if signed := bool(values.min(initial=0) < 0):
            values = values << 1 ^ values >> 63
        width = math.ceil(int(values.view("<u8").max(initial=1)).bit_length() / 8)
        header += width, signed
        planes += [
            values.view(np.uint8)[byte_index::8].copy() for byte_index in range(width)
        ]
    # Planes have skewed byte frequencies but few repeated sequences, so minimize the match search.
    zstd_params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=6
    )
    stream = zstandard.ZstdCompressor(compression_params=zstd_params).compressobj(
        sum(map(len, planes))
    )
    chunks = []
    for plane in planes:
        chunks += stream.compress(plane), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([bytes(header), *chunks, stream.flush()])


def unpack(packet: bytes) -> np.ndarray:
    """Decode a ``pack_columns`` packet into a 1-D array for a single column, or a 2-D array with a row per column."""
    header_size = 1 + 2 * packet[0]
    widths = packet[1:header_size:2]
    signed_flags = packet[2:header_size:2]
    planes = np.frombuffer(
        zstandard.decompress(packet[header_size:]), np.uint8
    ).reshape(sum(widths), -1)
    columns = np.zeros((len(widths), planes.shape[1]), "<u8")
    plane_iter = iter(planes)
    for column, width, signed in zip(columns, widths, signed_flags):
        for byte_index in range(width):
            column.view(np.uint8)[byte_index::8] = next(plane_iter)
        if signed:
            column[:] = column >> 1 ^ -(column & 1)
    return (columns if len(columns) > 1 else columns[0]).view("<i8")


def serialize(rows: pa.Table) -> bytes:
    """Serialize a block into one compressed payload: the packed ``ids``, followed by the rows with their id counts."""
    ids, counts = from_list_array(rows["ids"].combine_chunks())
    packet = pack_columns(ids)
    rows = rows.drop_columns("ids").append_column("ids", [counts])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return b"".join([len(packet).to_bytes(8, "little"), packet, sink.getvalue()])


def deserialize(payload: bytes) -> pa.Table:
    """Restore a block's rows from a payload written by ``serialize``."""
    ids_end = 8 + int.from_bytes(payload[:8], "little")
    rows = pa.ipc.open_stream(payload[ids_end:]).read_all()
    return rows.drop_columns("ids").append_column(
        "ids", to_list_array(unpack(payload[8:ids_end]), rows["ids"].to_numpy())
    )


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int = 0
) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(wanted), default, values.dtype)
    indices = np.searchsorted(sorted_keys[:-1], wanted)
    return np.where(sorted_keys[indices] == wanted, values[indices], default)


def _lookup_in_shards(
    batches: Iterator[pa.RecordBatch],
    reply: Callable[[np.ndarray, WeightFunction], list[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Map each request to a response using its shard's arrays. A shard's table row must precede its requests."""
    shard_arrays = {}
    empty_shard = np.zeros((2, 0), np.int64)
    for batch in batches:
        responses = []
        for row_index, shard in enumerate(batch["shard"].to_pylist()):
            payload = batch["payload"][row_index].as_py()
            if payload is None:
                shard_arrays = {
                    shard: [
                        batch[name][row_index].values.to_numpy().copy()
                        for name in ("hashes", "weights")
                    ]
                }
            else:
                responses.append(
                    pack_columns(
                        *reply(
                            unpack(payload),
                            partial(
                                _lookup_sorted, *shard_arrays.get(shard, empty_shard)
                            ),
                        )
                    )
                )
        yield batch.select(["block", "shard"]).drop_null().append_column(
            "payload", pa.array(responses, pa.binary())
        )
