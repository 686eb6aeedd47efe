"""Near-duplicate embedding detection: generate candidates from binary codes and verify them on the original vectors.

Each code substring is the key of one hash table, as in multi-index hashing (Norouzi et al., 2012). Cosine similarity
is checked for vectors that collide in a table and whose full codes are close. Exact duplicates are searched once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from cardlake.llm.arrays import UnionFind, find_run_slices, to_list_array
from cardlake.llm.quantizer import Quantizer, fit_quantizer, normalize_vectors
from cardlake.llm.tiles import EDGE_SCHEMA, assign_tiles, map_tiles
from cardlake.operators.graphs import with_component
from cardlake.operators.joins import lookup_join, filter_duplicate_keys
from cardlake.sources.scratch import materialize

CHUNK_ROWS = 512
MAX_SUBSTRING_BITS = 30
FINDINGS = f"{EDGE_SCHEMA}, n_links long"


def find_embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.999,
    sample_rows: int = 8192,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (vec_id, embedding, label) row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``min_cosine``. There are no false positives; a pair at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability. The minimum vec_id identifies each connected component and is the
    one kept. The quantizer is fitted on at most ``sample_rows`` vectors.

    Rows with a null id, label or vector, or with an empty, all-zero or non-finite vector, are never linked. Every
    row counts as a separate vector, so duplicate rows link to each other and are preserved in the result.
    """
    if not (0 < min_cosine < 1 and 0 < recall <= 1):
        raise ValueError(
            "min_cosine must lie between 0 and 1, and recall be above 0 and at most 1"
        )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    content_hash = when(
        is_valid,
        struct(*(xxhash64(lit(salt), "label", "embedding") for salt in range(2))),
    )
    rows = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding"
    ).withColumn("content", content_hash)
    members = materialize(rows.select("vec_id", "content"))
    distinct_vectors = materialize(
        rows.filter(is_valid)
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("label", "embedding")),
        )
    )

    edges = materialize(
        _find_similar_vectors(distinct_vectors, min_cosine, recall, sample_rows)
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = with_component(
        distinct_vectors.select("content", "node", "copies"),
        "node",
        edges.drop("n_links"),
        "root",
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    assignments = materialize(
        nodes.join(degrees, "node", "left").select(
            "content", n_links.alias("n_links"), "root"
        )
    )
    component_id = coalesce("root", "vec_id")
    return lookup_join(members, assignments, ["content"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_similar_vectors(
    classes: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> DataFrame:
    """Return one row per tile and linked vector, with the vector's root and link count within that tile."""
    n_vectors, max_dim = classes.agg(count("*"), F.max(array_size("embedding"))).first()
    if not n_vectors:
        return classes.sparkSession.createDataFrame([], FINDINGS)
    hash_key = pmod(xxhash64("content"), lit(n_vectors))
    sample = (
        classes.filter(hash_key < sample_rows)
        .orderBy(hash_key, "content")
        .limit(sample_rows)
        .select("embedding")
    )
    # Use about as many buckets as vectors to keep random collisions per vector low at any table size.
    substring_bits = min(n_vectors.bit_length(), MAX_SUBSTRING_BITS)
    unit_vectors = normalize_vectors(
        sample.toArrow()["embedding"].combine_chunks(), max_dim
    )
    quantizer = fit_quantizer(unit_vectors, min_cosine, substring_bits, recall)

    @arrow_udf("array<int>")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = quantizer.encode(normalize_vectors(vectors, max_dim))
        return to_list_array(codes.ravel(), np.full(len(codes), codes.shape[1]))

    encoded = materialize(
        classes.drop("content").withColumn("code", encode("embedding"))
    )
    blocking_key = xxhash64("label", array_size("embedding"))
    entries = encoded.select(
        "node",
        blocking_key.alias("scope"),
        posexplode("code").alias("table", "substring"),
    )
    entries = entries.select(
        "node", "table", xxhash64("scope", "table", "substring").alias("bucket")
    )
    # Drop singleton buckets first, so vectors are joined only to entries that have candidates.
    tiles = materialize(
        assign_tiles(materialize(filter_duplicate_keys(entries, "bucket")), CHUNK_ROWS)
    )
    candidates = lookup_join(tiles, encoded.drop("label"), ["node"])
    return map_tiles(
        candidates, lambda rows: _rerank(rows, quantizer, min_cosine), FINDINGS
    )


def _rerank(
    rows: pa.RecordBatch, quantizer: Quantizer, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    rows = rows.sort_by([("tile", "ascending"), ("node", "ascending")])
    nodes, copies, sides, tables = (
        rows[name].to_numpy() for name in ("node", "copies", "side", "table")
    )
    codes = rows["code"].flatten().to_numpy().reshape(len(rows), -1)
    unit_vectors = normalize_vectors(rows["embedding"])
    roots = nodes.copy()
    n_links = np.zeros(len(rows), np.int64)
    for tile in find_run_slices(rows["tile"].to_numpy()):
        left = tile.start + np.flatnonzero(sides[tile] <= 0)
        right = tile.start + np.flatnonzero(sides[tile] >= 0)
        distances = np.bitwise_count(codes[left, None] ^ codes[right])
        # Count each pair only once, in the first hash table where it collides.
        linked = distances[:, :, : tables[tile.start]].all(axis=2) & (
            distances.sum(axis=2) <= quantizer.radius
        )
        linked &= (left[:, None] < right) | (sides[tile.start] != 0)
        if linked.any():
            linked &= unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            n_links[left] += linked @ copies[right]
            n_links[right] += copies[left] @ linked
            union_find, (left_indices, right_indices) = UnionFind(
                tile.stop - tile.start
            ), np.nonzero(linked)
            union_find.join(
                left[left_indices] - tile.start, right[right_indices] - tile.start
            )
            roots[tile] = nodes[tile][union_find.roots()]
    yield pa.record_batch({"node": nodes, "other": roots, "n_links": n_links}).filter(
        n_links > 0
    )
