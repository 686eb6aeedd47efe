"""Line-level deduplication: remove the blocks of lines that a document shares with an earlier one.

Candidate document pairs come from shared hashes of lines and of runs of short lines, and a patience diff aligns each
pair. A hash only pairs a document with the first one that contains it, so the number of pairs is linear in the number
of lines, however often a line repeats. A long document may appear in many pairs, so the shorter document of each pair
is always shuffled to the longer one.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    btrim,
    col,
    explode,
    length,
    lit,
    min_by,
    split,
    transform,
    xxhash64,
)

from cardlake.llm.arrays import (
    SpanHasher,
    from_list_array,
    compute_row_indices,
    compute_row_offsets,
    sum_rows,
)
from cardlake.llm.editing import DOCUMENT_KEY, select_keyed_texts, remove_lines
from cardlake.operators.joins import lookup_join
from cardlake.sources.scratch import delete_materialized, materialize


def remove_common_blocks(docs: DataFrame, min_block_chars: int = 16) -> DataFrame:
    """Return all rows, with duplicate blocks removed from ``text`` and their 0-based line numbers in ``removed_lines``.

    Lines are compared after trimming whitespace. A document is aligned with the first document that contains each of
    its lines, each minimal run of lines that forms a block, and its full text, regardless of how many others contain
    them. An aligned block is removed if it has at least ``min_block_chars`` characters or covers the whole text, so a
    footer of that length is removed like any other line.

    An exact duplicate ends up with empty text. Rows with a null id or a null or blank text are unchanged and do not
    affect other rows. Rows with the same id are not compared, so repeated rows all get the same result.
    """
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(" \t\r\v\f"))
    )
    fingerprints = materialize(
        select_keyed_texts(docs)
        .withColumn("lines", trimmed_lines)
        .select(
            *DOCUMENT_KEY,
            transform("lines", lambda line: xxhash64(line)).alias("hashes"),
            transform("lines", lambda line: length(line)).alias("lengths"),
        )
        .dropDuplicates(DOCUMENT_KEY)
    )
    pairs = materialize(_find_candidate_pairs(fingerprints, min_block_chars))

    @arrow_udf("array<int>")
    def find_duplicate_lines(
        earlier_hashes: pa.Array, later_hashes: pa.Array, line_lengths: pa.Array
    ) -> pa.Array:
        rows = (
            [cell.values.to_numpy() for cell in row]
            for row in zip(earlier_hashes, later_hashes, line_lengths)
        )
        return pa.array(
            (_find_common_block_lines(*row, min_block_chars) for row in rows),
            pa.list_(pa.int32()),
        )

    duplicate_line = explode(
        find_duplicate_lines("earlier_hashes", "hashes", "lengths")
    )
    removals = materialize(
        _with_outlines(pairs, fingerprints).select(
            *DOCUMENT_KEY, duplicate_line.alias("line")
        )
    )
    delete_materialized(fingerprints, pairs)
    return remove_lines(docs, removals, "removed_lines")


def align_patience(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Return the index pairs of the lines matched by a patience diff, in increasing order on both sides.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence of lines that are
    unique on both sides anchors the alignment, and the gaps between anchors are aligned the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_lo, left_hi, right_lo, right_hi = gaps.pop()
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_lo] == right[right_lo]
        ):
            matches.append((left_lo, right_lo))
            left_lo, right_lo = left_lo + 1, right_lo + 1
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_hi - 1] == right[right_hi - 1]
        ):
            left_hi, right_hi = left_hi - 1, right_hi - 1
            matches.append((left_hi, right_hi))
        if left_lo == left_hi or right_lo == right_hi:
            continue
        anchors = [
            (left_lo + i, right_lo + j)
            for i, j in _find_longest_increasing_subsequence(
                _find_anchors(left[left_lo:left_hi], right[right_lo:right_hi])
            )
        ]
        matches += anchors
        for i, j in [*anchors, (left_hi, right_hi)] if anchors else ():
            gaps.append((left_lo, i, right_lo, j))
            left_lo, right_lo = i + 1, j + 1
    return sorted(matches)


def align_condensed(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Compute the ``align_patience`` result, first collapsing each run of lines found on only one side to one line."""
    left_indices = _select_alignment_lines(left, right)
    right_indices = _select_alignment_lines(right, left)
    matches = align_patience(left[left_indices].tolist(), right[right_indices].tolist())
    return [(left_indices.item(i), right_indices.item(j)) for i, j in matches]


def _find_candidate_pairs(fingerprints: DataFrame, min_chars: int) -> DataFrame:
    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (hashes, line_counts), (line_lengths, _) = from_list_array(
                batch["hashes"]
            ), from_list_array(batch["lengths"])
            doc_indices, starts, stops = _find_candidate_spans(
                line_lengths, line_counts, min_chars
            )
            rows = (
                batch.select(DOCUMENT_KEY)
                .take(doc_indices)
                .append_column("size", pa.array(line_counts[doc_indices], pa.int32()))
            )
            yield rows.append_column(
                "hash", pa.array(SpanHasher(hashes)(starts, stops - starts))
            )

    span_hashes = fingerprints.mapInArrow(
        hash_spans, "doc_id long, text_hash long, size int, hash long"
    )
    shared_hashes = materialize(
        span_hashes.groupBy("hash")
        .agg(
            F.min("doc_id").alias("earlier_id"),
            min_by("size", "doc_id").alias("earlier_size"),
            F.max("doc_id").alias("last_id"),
        )
        .filter(col("earlier_id") < col("last_id"))
    )
    return (
        lookup_join(span_hashes, shared_hashes, ["hash"])
        .filter(col("earlier_id") < col("doc_id"))
        .groupBy(*DOCUMENT_KEY, "earlier_id")
        .agg(bool_or(col("earlier_size") > col("size")).alias("earlier_is_longer"))
    )


def _find_candidate_spans(
    line_lengths: np.ndarray, line_counts: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start and stop of each span to hash.

    The spans are every non-blank line, every non-blank text, and the minimal blocks that start or end at a short line.
    Each short line of a block may first appear in a different document, so only hashing the whole run finds the
    document that contains them all.
    """
    char_offsets = np.append(0, np.cumsum(line_lengths, dtype=np.int64))
    doc_indices = compute_row_indices(line_counts)
    nonblank_lines = np.flatnonzero(line_lengths)
    has_text = sum_rows(line_lengths, line_counts) > 0
    short_lines = nonblank_lines[line_lengths[nonblank_lines] < min_chars]
    doc_starts = compute_row_offsets(line_counts)[has_text]
    forward_stops = np.searchsorted(char_offsets, char_offsets[short_lines] + min_chars)
    backward_starts = (
        np.searchsorted(
            char_offsets, char_offsets[short_lines + 1] - min_chars, side="right"
        )
        - 1
    )
    starts = np.concatenate([nonblank_lines, doc_starts, short_lines, backward_starts])
    stops = np.concatenate(
        [
            nonblank_lines + 1,
            doc_starts + line_counts[has_text],
            forward_stops,
            short_lines + 1,
        ]
    )
    in_same_doc = doc_indices.take(starts, mode="clip") == doc_indices.take(
        stops - 1, mode="clip"
    )
    is_valid = in_same_doc & (starts >= 0) & (stops <= len(line_lengths))
    return doc_indices[starts[is_valid]], starts[is_valid], stops[is_valid]


def _with_outlines(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Join both documents' line fingerprints to each pair, the longer one last to avoid shuffling it once per pair."""
    earlier_docs = fingerprints.select(
        col("doc_id").alias("earlier_id"), col("hashes").alias("earlier_hashes")
    )
    earlier_longer = pairs.filter("earlier_is_longer")
    later_longer = pairs.filter(~col("earlier_is_longer"))
    earlier_joined = lookup_join(
        lookup_join(earlier_longer, fingerprints, DOCUMENT_KEY),
        earlier_docs,
        ["earlier_id"],
        like=earlier_longer,
    )
    later_joined = lookup_join(
        lookup_join(later_longer, earlier_docs, ["earlier_id"]),
        fingerprints,
        DOCUMENT_KEY,
        like=later_longer,
    )
    return earlier_joined.unionByName(later_joined)


def _find_common_block_lines(
    earlier_hashes: np.ndarray,
    later_hashes: np.ndarray,
    line_lengths: np.ndarray,
    min_chars: int,
) -> list[int]:
    required_chars = min(min_chars, line_lengths.sum())
    duplicate_lines = []
    # Gaps and islands: within a contiguous block, line index minus match rank is constant on both sides.
    keyed_matches = (
        (i - rank, j - rank, j)
        for rank, (i, j) in enumerate(align_condensed(earlier_hashes, later_hashes))
    )
    for _, block in groupby(keyed_matches, key=lambda match: match[:2]):
        block_lines = [match[2] for match in block]
        if line_lengths[block_lines].sum() >= required_chars:
            duplicate_lines += block_lines
    return duplicate_lines


def _select_alignment_lines(hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the lines shared with the other side, and of the first line of each unshared run."""
    is_shared = np.isin(hashes, other_hashes)
    return np.flatnonzero(is_shared | np.append(True, is_shared)[:-1])


def _find_anchors(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Return the index pairs of lines unique on both sides. If there are none, pair each line's n-th occurrences."""
    left_positions = _index_occurrences(left)
    right_positions = _index_occurrences(right)
    shared = [
        occurrence for occurrence in left_positions if occurrence in right_positions
    ]
    unique = [
        (line, 1)
        for line, _ in shared
        if (line, 2) not in left_positions and (line, 2) not in right_positions
    ]
    return [
        (left_positions[occurrence], right_positions[occurrence])
        for occurrence in unique or shared
    ]


def _index_occurrences(lines: Sequence[int]) -> dict[tuple[int, int], int]:
    counts, positions = Counter(), {}
    for position, line in enumerate(lines):
        counts[line] += 1
        positions[line, counts[line]] = position
    return positions


def _find_longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, by patience sort with back-pointers."""
    tails: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, position) in enumerate(pairs):
        pile = bisect_left(tails, position, key=lambda tail: pairs[tail][1])
        predecessors.append(tails[pile - 1] if pile else None)
        tails[pile : pile + 1] = [index]
    subsequence = []
    index = tails[-1] if tails else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
