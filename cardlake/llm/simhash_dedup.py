"""Near-duplicate document detection with SimHash and a Gray-ordered hierarchical index (Tang et al., 2015).

Fingerprints within Hamming distance d differ in at most d bands. For each combination of all but d bands, Spark
buckets the fingerprints that match on those bands, and a task searches the index for similar pairs within each
bucket. Identical fingerprints are deduplicated before the search.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, posexplode, struct, xxhash64
from xxhash import xxh64_intdigest

from cardlake.llm.arrays import (
    UnionFind,
    compute_block_slices,
    concat_ranges,
    compute_row_indices,
    compute_row_offsets,
)
from cardlake.llm.tiles import EDGE_SCHEMA, assign_tiles, build_edge_batch, map_tiles
from cardlake.operators.graphs import with_component
from cardlake.operators.joins import lookup_join
from cardlake.operators.windows import top_n_per_group
from cardlake.sources.scratch import materialize

BITS = 64
FANOUT = 4
CHUNK_ROWS = 8192
MEAN_BUCKET_ROWS = 2048
MAX_KEY_BANDS = 3
FRONTIER_ROWS = 2**16


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits in a long) and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and a component's id is its minimum doc_id.
    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    A row with a null id adds no edges; it gets the component of an identical fingerprint, or null if there is none.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    fingerprints_df = materialize(
        docs.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    nodes_df = materialize(
        fingerprints_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
    )
    components_df = with_component(
        nodes_df, "node", _find_similar_pairs(nodes_df, max_distance), "component_id"
    )
    labeled_df = lookup_join(
        fingerprints_df,
        materialize(components_df.drop("node")),
        ["fingerprint"],
        "left",
    )
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row for the lowest ``doc_id`` in each component, plus all rows with a null id."""
    components_df = simhash_components(docs, shingle_words, max_distance)
    duplicate_ids_df = materialize(
        components_df.filter(col("doc_id") != col("component_id"))
        .select("doc_id")
        .distinct()
    )
    canonical_df = (
        docs.select("doc_id", struct("*").alias("row"))
        .dropna()
        .join(duplicate_ids_df, "doc_id", "left_anti")
    )
    deduplicated_df = top_n_per_group(
        canonical_df, ["doc_id"], [xxhash64("row.text")], 1, "copy"
    )
    return deduplicated_df.select("row.*").union(docs.filter(col("doc_id").isNull()))


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash: the bits set in over half of a text's XXH64 shingle hashes (seed 42), duplicates included.

    ASCII letters are lowercased and a shingle's words are joined by spaces. A shorter text forms a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for block in compute_block_slices(texts):
            fingerprints[block] = _compute_majority_bits(
                *_hash_shingles(texts[block], shingle_words)
            )
        return pa.array(fingerprints)

    return simhash(text)


class GrayIndex:
    """A tree index over fingerprints sorted in Gray code order, where neighbors share many bits.

    Each node stores a mask and a pattern for the bits common to its subtree that no ancestor covers. A search
    accumulates the Hamming distance as it descends and prunes a subtree once the distance exceeds the threshold.
    """

    def __init__(self, fingerprints: np.ndarray):
        ranks = fingerprints.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            ranks ^= ranks >> shift
        self._order = np.argsort(ranks)
        self._prints = patterns = fingerprints[self._order]
        masks = ~np.zeros_like(fingerprints)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), FANOUT)
            set_in_all = np.bitwise_and.reduceat(patterns, group_starts)
            set_in_any = np.bitwise_or.reduceat(patterns, group_starts)
            parent_masks = np.bitwise_and.reduceat(masks, group_starts) & ~(
                set_in_all ^ set_in_any
            )
            self._levels.append(
                (masks & ~parent_masks.repeat(FANOUT)[: len(masks)], patterns)
            )
            masks, patterns = parent_masks, set_in_all
        self._levels.append((masks, patterns))

    def close_pairs(
        self, max_distance: int, equal_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of indices for all pairs within ``max_distance`` that match on ``equal_bits``."""
        size = len(self._prints)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(size),
                np.zeros(size, int),
                np.zeros(size, np.uint8),
            )
        ]
        while stack:
            height, queries, nodes, distances = stack.pop()
            masks, patterns = self._levels[height]
            diff_bits = (
                self._prints[queries] ^ patterns.take(nodes, mode="clip")
            ) & masks.take(nodes, mode="clip")
            distances = distances + np.bitwise_count(diff_bits)
            # Each pair is found from its later member, so only visit nodes that start before the query.
            is_candidate = (
                (distances <= max_distance)
                & (diff_bits & equal_bits == 0)
                & (nodes * FANOUT**height < queries)
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield self._order[queries], self._order[nodes]
                continue
            for start in range(0, len(nodes), FRONTIER_ROWS):
                chunk = slice(start, start + FRONTIER_ROWS)
                children = (nodes[chunk, None] * FANOUT + np.arange(FANOUT)).ravel()
                stack.append(
                    (
                        height - 1,
                        queries[chunk].repeat(FANOUT),
                        children,
                        distances[chunk].repeat(FANOUT),
                    )
                )


def build_key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match exactly under at least one.

    Larger inputs get more and longer keys, so random collisions do not overload a bucket. The pairs found are the same.
    """
    for bands_per_key in range(1, MAX_KEY_BANDS + 1):
        num_bands = max_distance + bands_per_key
        if num_fingerprints <= MEAN_BUCKET_ROWS * 2 ** (
            BITS * bands_per_key // num_bands
        ):
            break
    bands = [
        2**stop - 2**start
        for start, stop in pairwise(BITS * i // num_bands for i in range(num_bands + 1))
    ]
    return [sum(key_bands) for key_bands in combinations(bands, bands_per_key)]


def _find_similar_pairs(classes: DataFrame, max_distance: int) -> DataFrame:
    """Return enough edges between ``node`` ids to preserve the connected components of similar fingerprints."""
    masks = build_key_masks(classes.count(), max_distance)
    keys = [
        col("fingerprint").bitwiseAND(mask)
        for mask in np.array(masks, np.uint64).view(np.int64).tolist()
    ]
    keyed_df = classes.select(
        "node", "fingerprint", posexplode(array(*keys)).alias("table", "bucket")
    )

    def find_edges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for table_id, mask in enumerate(masks):
            table_rows = batch.filter(pc.equal(batch["table"], table_id))
            nodes, first_indices = np.unique(
                table_rows["node"].to_numpy(), return_index=True
            )
            # Move the key bits to the front so that the top of the tree separates the buckets.
            index = GrayIndex(
                _move_masked_bits_to_front(
                    table_rows["fingerprint"].to_numpy().view(np.uint64)[first_indices],
                    mask,
                )
            )
            union_find = UnionFind(len(nodes))
            for pairs in index.close_pairs(
                max_distance, equal_bits=2**BITS - 2 ** (BITS - mask.bit_count())
            ):
                union_find.join(*pairs)
            yield build_edge_batch(nodes, nodes[union_find.roots()])

    return map_tiles(
        assign_tiles(
            keyed_df.withColumn("bucket", xxhash64("table", "bucket")), CHUNK_ROWS
        ),
        find_edges,
        EDGE_SCHEMA,
    )


def _move_masked_bits_to_front(fingerprints: np.ndarray, mask: int) -> np.ndarray:
    """Move the masked bits to the most significant positions, preserving Hamming distances."""
    permuted = np.zeros_like(fingerprints)
    for target_bit, source_bit in enumerate(
        sorted(range(BITS), key=lambda bit: mask >> bit & 1)
    ):
        permuted |= (fingerprints >> source_bit & 1) << target_bit
    return permuted


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    normalized = [
        b" ".join([*text.lower().split(), b""])
        for text in texts.fill_null("").cast("large_binary").to_pylist()
    ]
    data = b"".join(normalized)
    word_counts = np.array([text.count(b" ") for text in normalized])
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
    )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(compute_row_offsets(word_counts), shingle_counts)
    starts = word_starts[first_words]
    stops = (
        word_starts[
            first_words + np.minimum(word_counts, shingle_words).repeat(shingle_counts)
        ]
        - 1
    )
    hashes = (
        xxh64_intdigest(data[start:stop], 42)
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return np.fromiter(hashes, "<u8", len(first_words)), shingle_counts


def _compute_majority_bits(
    hashes: np.ndarray, shingle_counts: np.ndarray
) -> np.ndarray:
    """Compute each text's majority bits from byte histograms, which takes 8 passes over the hashes instead of 64."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = compute_row_indices(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(shingle_counts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
