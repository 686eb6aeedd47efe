"""Remove exact and near-duplicate paragraphs using MinHash LSH.

Paragraphs whose signatures match in a band share a bucket and are verified by exact Jaccard similarity. Each is first
compared with its bucket's leader, which resolves a group of near duplicates in linear time. Only those that do not
match the leader are then compared with the rest of the bucket, so no link between candidates is missed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    inline,
    lit,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from cardlake.llm import arrays
from cardlake.llm.editing import DOCUMENT_KEY, select_keyed_texts, remove_lines
from cardlake.llm.tiles import EDGE_SCHEMA, assign_tiles, build_edge_batch, map_tiles
from cardlake.operators.graphs import with_component
from cardlake.operators.joins import lookup_join
from cardlake.sources.scratch import delete_materialized, materialize

SIGNATURES = "doc_id long, text_hash long, line int, node long, buckets array<long>"
MAX_HASHES = 64
CHUNK_ROWS = 256
MATRIX_COLUMNS = 8192


def remove_repeated_paragraphs(
    docs: DataFrame,
    min_words: int = 20,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Remove duplicate paragraphs from ``text`` and list their zero-based line numbers in ``removed_paragraphs``.

    A paragraph is a line of at least ``min_words`` words. Two are linked if the Jaccard similarity of their shingles
    is at least ``similarity``; a pair exactly at that threshold collides with probability ``recall``. The earliest
    paragraph of each connected component is kept, ordered by doc_id and then by position in the text.

    All rows are returned. Rows with a null id or a null or empty text are unchanged and do not affect other rows.
    Duplicate rows are treated as one document and get the same result.
    """
    removals = find_repeated_paragraphs(
        docs, min_words, shingle_words, similarity, recall
    )
    return remove_lines(docs, removals, "removed_paragraphs")


def find_repeated_paragraphs(
    docs: DataFrame,
    min_words: int = 20,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return the materialized ``DOCUMENT_KEY`` and ``line`` of each paragraph ``remove_repeated_paragraphs`` removes."""
    if min_words < shingle_words:
        raise ValueError("a paragraph must have at least the words of one shingle")
    texts = select_keyed_texts(docs)
    position = struct(*DOCUMENT_KEY, "line")
    paragraphs = materialize(
        _compute_signatures(
            texts, min_words, shingle_words, *tune_bands(similarity, recall)
        )
    )
    # Paragraphs with the same word sequence collapse into one node.
    aggregations = F.min(position).alias("first"), first("buckets").alias("buckets")
    nodes = materialize(paragraphs.groupBy("node").agg(*aggregations))
    candidates = _find_bucket_collisions(nodes)
    shingles = materialize(
        _compute_shingles(
            texts,
            nodes.join(candidates.select("node").distinct(), "node"),
            shingle_words,
        )
    )
    edges = _verify_candidate_links(candidates, shingles, similarity)

    components = materialize(
        with_component(nodes.select("node", "first"), "node", edges, "component")
    )
    canonical_by_component = materialize(
        components.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    canonical_by_node = materialize(
        lookup_join(components, canonical_by_component, ["component"]).select(
            "node", "keeper"
        )
    )
    duplicates = lookup_join(paragraphs, canonical_by_node, ["node"]).filter(
        position != col("keeper")
    )
    removals = materialize(duplicates.select(*DOCUMENT_KEY, "line"))
    delete_materialized(
        paragraphs,
        nodes,
        candidates,
        shingles,
        components,
        canonical_by_component,
        canonical_by_node,
    )
    return removals


def tune_bands(similarity: float, recall: float) -> tuple[int, int]:
    """Choose the bands and rows per band that reach ``recall`` with the fewest false positives, within ``MAX_HASHES``."""
    if not (0 < similarity < 1 and 0 < recall < 1):
        raise ValueError("similarity and recall must lie between 0 and 1")
    for rows in range(MAX_HASHES, 0, -1):
        bands = math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= MAX_HASHES:
            break
    return bands, rows


def _compute_signatures(
    texts: DataFrame, min_words: int, shingle_words: int, bands: int, rows: int
) -> DataFrame:
    multipliers = (
        arrays.splitmix64(np.arange(1, bands * rows + 1)).reshape(bands, rows) | 1
    )

    def hash_paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            lines = pc.split_pattern(block["text"], "\n")
            words = arrays.EncodedWords(lines.flatten())
            lines_per_doc = lines.value_lengths().to_numpy()
            paragraph_lines = np.flatnonzero(words.counts >= min_words)
            starts = arrays.compute_row_offsets(words.counts)[paragraph_lines]
            word_counts = words.counts[paragraph_lines]
            hash_spans = arrays.SpanHasher(words)
            shingle_counts = word_counts - shingle_words + 1
            shingles = hash_spans(
                arrays.concat_ranges(starts, shingle_counts), shingle_words
            )
            buckets = np.zeros((len(paragraph_lines), bands), np.int64)
            shingle_offsets = arrays.compute_row_offsets(shingle_counts)
            for (band, _), multiplier in np.ndenumerate(multipliers):
                min_hashes = np.minimum.reduceat(shingles * multiplier, shingle_offsets)
                buckets[:, band] = arrays.splitmix64(buckets[:, band] ^ min_hashes)
            doc_indices = arrays.compute_row_indices(lines_per_doc)[paragraph_lines]
            yield pa.record_batch(
                {
                    **{name: block[name].take(doc_indices) for name in DOCUMENT_KEY},
                    "line": (
                        paragraph_lines
                        - arrays.compute_row_offsets(lines_per_doc)[doc_indices]
                    ).astype(np.int32),
                    "node": hash_spans(starts, word_counts),
                    "buckets": arrays.to_list_array(
                        buckets.ravel(), np.full(len(paragraph_lines), bands)
                    ),
                }
            )

    return texts.mapInArrow(hash_paragraphs, SIGNATURES)


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, and the bucket's ``leader`` and ``size`` for buckets with more than one node."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = memberships.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return materialize(
        lookup_join(
            memberships, materialize(buckets.filter(col("size") > 1)), ["bucket"]
        )
    )


def _compute_shingles(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the distinct shingle hashes of each node from its ``first`` occurrence."""
    positions = collect_list(struct("node", "line"))
    positions_by_doc = (
        nodes.select("node", "first.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(positions.alias("at"))
    )
    words = array_remove(split(get("lines", col("line")), r"[\x20\x09-\x0D]+"), "")
    starts = sequence(lit(1), array_size("words") - shingle_words + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice("words", start, shingle_words))
    )
    return (
        texts.join(positions_by_doc, DOCUMENT_KEY)
        .select(split("text", "\n").alias("lines"), "at")
        .select("lines", inline("at"))
        .select("node", words.alias("words"))
        .select("node", array_distinct(hashes).alias("shingles"))
    )


def _verify_candidate_links(
    candidates: DataFrame, shingles: DataFrame, similarity: float
) -> DataFrame:
    pairs = materialize(candidates.select("node", "leader").distinct())
    pair_shingles = lookup_join(
        pairs, shingles.toDF("leader", "leading"), ["leader"]
    ).join(shingles, "node")
    intersection_size = array_size(array_intersect("shingles", "leading"))
    jaccard = intersection_size / (
        array_size("shingles") + array_size("leading") - intersection_size
    )
    checked_pairs = materialize(
        pair_shingles.select("node", "leader", (jaccard >= similarity).alias("settled"))
    )

    large_bucket_members = materialize(
        candidates.filter(col("size") > 2)
        .join(checked_pairs, ["node", "leader"])
        .drop("leader", "size")
    )
    unresolved_buckets = materialize(
        large_bucket_members.filter(~col("settled")).select("bucket").distinct()
    )
    members_to_compare = materialize(
        lookup_join(large_bucket_members, unresolved_buckets, ["bucket"], "left_semi")
    )
    tiles = lookup_join(
        assign_tiles(members_to_compare, CHUNK_ROWS, settled="settled"),
        shingles,
        ["node"],
        like=members_to_compare,
    )
    pairwise_edges = map_tiles(
        tiles, lambda rows: _find_similar_in_tiles(rows, similarity), EDGE_SCHEMA
    )
    return (
        checked_pairs.filter("settled").select("node", "leader").union(pairwise_edges)
    )


def _find_similar_in_tiles(
    rows: pa.RecordBatch, similarity: float
) -> Iterator[pa.RecordBatch]:
    rows = rows.sort_by([("tile", "ascending"), ("node", "ascending")])
    nodes = rows["node"].to_numpy()
    shingles = rows["shingles"]
    roots = nodes.copy()
    for tile in arrays.find_run_slices(rows["tile"].to_numpy()):
        values, sizes = arrays.from_list_array(shingles[tile])
        intersection_sizes = _count_intersections(values, sizes)
        union_find = arrays.UnionFind(len(sizes))
        union_find.join(
            *np.nonzero(
                intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
                >= similarity
            )
        )
        roots[tile] = nodes[tile][union_find.roots()]
    yield build_edge_batch(nodes, roots)


def _count_intersections(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    _, codes, value_counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = value_counts[codes] > 1
    set_indices = arrays.compute_row_indices(sizes)[is_shared]
    columns = (np.cumsum(value_counts > 1) - 1)[codes[is_shared]]
    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    column_count = columns.max(initial=-1) + 1
    for start in range(0, column_count, MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(MATRIX_COLUMNS, column_count - start)), np.float32
        )
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes
