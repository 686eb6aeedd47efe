"""Deduplicate whole paragraphs (by MinHash) and passages within or across lines in a single edit.

Paragraph comparison misses a passage pasted into unrelated paragraphs, because they remain dissimilar overall.
To find these, each passage-length sliding window gets a single MinHash value. Adjacent windows usually share it, so
few values are shuffled, and only windows with colliding MinHashes are compared in full.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    when,
)

from cardlake.llm.arrays import (
    SpanHasher,
    EncodedWords,
    compute_row_indices,
    compute_row_offsets,
    find_run_starts,
    iter_text_blocks,
)
from cardlake.llm.editing import (
    DOCUMENT_KEY,
    apply_edits,
    select_keyed_texts,
    removed_lines,
    remove_lines_from_text,
)
from cardlake.llm.paragraph_dedup import find_repeated_paragraphs
from cardlake.operators.joins import lookup_join
from cardlake.sources.scratch import delete_materialized, materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Each document is searched in its original form and, if it has duplicate paragraphs, again without them (``thinned``).
VERSION_KEYS = [*DOCUMENT_KEY, "thinned"]
WINDOW_SCHEMA = "doc_id long, text_hash long, thinned boolean, hash long"
SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_repeated_text(
    docs: DataFrame, passage_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Combine the removals and output columns of ``remove_repeated_paragraphs`` and ``remove_repeated_passages``.

    Duplicate passages that only become contiguous after paragraph removal are also removed. Both columns refer to the
    original text, so a removed passage may contain removed paragraphs.
    """
    removals_df = find_repeated_paragraphs(docs, similarity=similarity)
    texts_df = select_keyed_texts(docs)
    removed_lines_df = removed_lines(removals_df)
    affected_df = texts_df.join(removed_lines_df.hint("shuffle_hash"), DOCUMENT_KEY)
    thinned_df = materialize(
        affected_df.select(
            *DOCUMENT_KEY, remove_lines_from_text(col("removed")).alias("text")
        )
    )
    versions_df = texts_df.withColumn("thinned", lit(False)).union(
        thinned_df.withColumn("thinned", lit(True))
    )
    edits_df = materialize(
        _find_repeated_windows(versions_df, passage_words).join(
            removed_lines_df, DOCUMENT_KEY, "full"
        )
    )
    delete_materialized(removals_df, thinned_df)
    removed_paragraphs = coalesce("removed", array().cast("array<int>"))
    return _apply_removals(
        docs, edits_df, passage_words, removed_paragraphs=removed_paragraphs
    )


def remove_repeated_passages(docs: DataFrame, passage_words: int = 50) -> DataFrame:
    """Remove passages of at least ``passage_words`` words found in an earlier document from ``text``, keeping all rows.

    ``removed_passages`` lists the removed spans as code point offsets into the original text. Passages may span lines,
    and whitespace differences between words are ignored. Rows with a null id or null or empty text are unchanged and
    do not affect other rows. Rows that share an id are not compared, so duplicate rows all get the same result.
    """
    windows_df = _find_repeated_windows(
        select_keyed_texts(docs).withColumn("thinned", lit(False)), passage_words
    )
    return _apply_removals(
        docs,
        windows_df.withColumn("removed", lit(None).cast("array<int>")),
        passage_words,
    )


def _find_repeated_windows(texts_df: DataFrame, passage_words: int) -> DataFrame:
    """Return start offsets (``words``, ``thinned_words``) of windows seen in earlier documents, per ``DOCUMENT_KEY``."""

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            row_indices, _, minhashes, _ = _hash_windows(block["text"], passage_words)
            run_starts = find_run_starts(minhashes + row_indices)
            yield block.select(VERSION_KEYS).take(
                row_indices[run_starts]
            ).append_column("hash", pa.array(minhashes[run_starts]))

    def find_candidate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            row_indices, word_offsets, minhashes, hashes = _hash_windows(
                block["text"], passage_words
            )
            colliding_hashes = np.sort(block["colliding"].flatten().to_numpy())
            is_candidate = (
                colliding_hashes.take(
                    np.searchsorted(colliding_hashes, minhashes), mode="clip"
                )
                == minhashes
            )
            keys = block.select(VERSION_KEYS).take(row_indices[is_candidate])
            yield keys.append_column(
                "hash", pa.array(hashes[is_candidate])
            ).append_column("word", pa.array(word_offsets[is_candidate]))

    collisions_df = _filter_shared_hashes(
        texts_df.mapInArrow(compute_minhashes, WINDOW_SCHEMA)
    )
    candidates_df = texts_df.join(
        collisions_df.groupBy(*VERSION_KEYS).agg(
            collect_set("hash").alias("colliding")
        ),
        VERSION_KEYS,
    )
    windows_df = _filter_shared_hashes(
        candidates_df.mapInArrow(find_candidate_windows, f"{WINDOW_SCHEMA}, word long")
    )
    delete_materialized(collisions_df)
    duplicates_df = windows_df.filter(col("doc_id") > col("first_id"))
    is_thinned = col("thinned")
    word_offset = col("word")
    return duplicates_df.groupBy(*DOCUMENT_KEY).agg(
        collect_set(when(~is_thinned, word_offset)).alias("words"),
        collect_set(when(is_thinned, word_offset)).alias("thinned_words"),
    )


def _apply_removals(
    docs: DataFrame, edits_df: DataFrame, passage_words: int, **extra_columns: Column
) -> DataFrame:
    """Remove the windows (from ``_find_repeated_windows``) and ``removed`` lines in ``edits_df`` from the documents."""

    @arrow_udf(f"text string, spans {SPANS_TYPE}")
    def remove_spans_udf(
        texts: pa.Array,
        line_indices: pa.Array,
        window_starts: pa.Array,
        thinned_starts: pa.Array,
    ) -> pa.Array:
        def to_numpy(scalar: pa.ListScalar) -> np.ndarray:
            return (
                scalar.values.to_numpy() if scalar.is_valid else np.zeros(0, np.int64)
            )

        span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
        rows = zip(texts, line_indices, window_starts, thinned_starts)
        results = (
            (
                _remove_spans(text.as_py(), *map(to_numpy, positions), passage_words)
                if text.is_valid
                else None
            )
            for text, *positions in rows
        )
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    text_to_edit = when(
        col("words").isNotNull() | col("removed").isNotNull(), col("text")
    )
    removed_passages = coalesce("cut.spans", array().cast(SPANS_TYPE))
    return apply_edits(
        docs,
        edits_df,
        {"cut": remove_spans_udf(text_to_edit, "removed", "words", "thinned_words")},
        {
            "text": coalesce("cut.text", "text"),
            **extra_columns,
            "removed_passages": removed_passages,
        },
    )


def _filter_shared_hashes(df: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` occurs under multiple document ids, adding the minimum id as ``first_id``."""
    hashes_df = materialize(df)
    id_ranges_df = hashes_df.groupBy("hash").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_df = materialize(
        id_ranges_df.filter(col("first_id") < col("last_id")).drop("last_id")
    )
    result_df = materialize(lookup_join(hashes_df, shared_df, ["hash"]))
    delete_materialized(hashes_df, shared_df)
    return result_df


def _hash_windows(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each word window's row index, word offset within that row, minimum shingle hash and full hash."""
    words = EncodedWords(texts)
    hash_spans, (starts, window_counts) = SpanHasher(words), words.windows(window_size)
    # Shingles of about two thirds of the window rarely match by chance, yet the minimum still changes infrequently.
    doublings = max(window_size // 3, 1).bit_length() - 1
    shingle_words = window_size - 2**doublings + 1
    minhashes = hash_spans(
        np.arange(len(words.codes) - shingle_words + 1), shingle_words
    )
    for step in range(doublings):
        minhashes = np.minimum(minhashes[: -(2**step)], minhashes[2**step :])
    row_indices = compute_row_indices(window_counts)
    return (
        row_indices,
        starts - compute_row_offsets(words.counts)[row_indices],
        minhashes[starts],
        hash_spans(starts, window_size),
    )


def _remove_spans(
    text: str,
    line_indices: np.ndarray,
    window_starts: np.ndarray,
    thinned_starts: np.ndarray,
    window_size: int,
) -> dict:
    """Remove the given lines and word windows, returning the remaining text and the removed passage spans."""
    line_lengths = np.array([len(line) for line in text.split("\n")])
    line_starts = compute_row_offsets(line_lengths + 1)[line_indices]
    paragraph_spans = np.column_stack(
        [line_starts, line_starts + line_lengths[line_indices]]
    )
    passage_spans = _get_passage_spans(
        text, paragraph_spans, window_starts, thinned_starts, window_size
    )
    removals = [(*span, False) for span in passage_spans] + [
        (*span, True) for span in paragraph_spans.tolist()
    ]
    segments = []
    cleared_lines = set()
    position = 0
    output_line = 0
    for start, stop, is_paragraph in sorted(removals):
        segments.append(text[position:start])
        position = max(position, stop)
        output_line = output_line + segments[-1].count("\n")
        if is_paragraph:
            cleared_lines.add(output_line)
    # Drop a removed paragraph's line break too, unless removing an enclosing passage left other words on that line.
    remaining_lines = enumerate("".join([*segments, text[position:]]).split("\n"))
    retained_lines = (
        line
        for index, line in remaining_lines
        if index not in cleared_lines or WORD.search(line)
    )
    return {
        "text": "\n".join(retained_lines),
        "spans": [{"start": start, "stop": stop} for start, stop in passage_spans],
    }


def _get_passage_spans(
    text: str,
    paragraph_spans: np.ndarray,
    window_starts: np.ndarray,
    thinned_starts: np.ndarray,
    window_size: int,
) -> list[tuple[int, int]]:
    """Merge the windows of both text versions into spans of the original text, each with one trailing space if present."""
    if not len(window_starts) + len(thinned_starts):
        return []
    word_spans = [match.span() for match in WORD.finditer(text)]
    bounds_before = np.searchsorted(
        paragraph_spans.ravel(), [start for start, _ in word_spans], side="right"
    )
    retained_words = np.flatnonzero(bounds_before % 2 == 0)
    start_counts = np.bincount(
        np.append(window_starts, retained_words[thinned_starts]),
        minlength=len(word_spans) + 1,
    )
    stop_counts = np.bincount(
        np.append(
            window_starts + window_size,
            retained_words[thinned_starts + window_size - 1] + 1,
        ),
        minlength=len(word_spans) + 1,
    )
    word_ranges = np.flatnonzero(
        np.diff(np.cumsum(start_counts - stop_counts) > 0, prepend=False)
    ).reshape(-1, 2)
    spans = (
        (word_spans[start_word][0], word_spans[stop_word - 1][1])
        for start_word, stop_word in word_ranges
    )
    return [(start, stop + text.startswith(" ", stop)) for start, stop in spans]
