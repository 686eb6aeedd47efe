"""Array helpers for the work inside a task. Ragged data is one flat array and the length of each row."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text is worked on in blocks of about this size, which bounds a task's memory. No text is ever divided.
BLOCK_BYTES = 2**22
ROLLING_BASE = 0x9E3779B97F4A7C15


def compute_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> list[slice]:
    """Consecutive stretches of the texts, each of about ``block_bytes`` plus at most one text."""
    return find_run_slices(
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // block_bytes
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column has the size of a block."""
    for batch in batches:
        for stretch in compute_block_slices(batch["text"]):
            yield batch[stretch]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def find_run_slices(values: np.ndarray) -> list[slice]:
    """The runs of equal values."""
    return [
        slice(start, stop)
        for start, stop in pairwise([*find_run_starts(values).tolist(), len(values)])
    ]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and each value's place among them, with fewer copies than ``np.unique`` makes."""
    order = np.argsort(values)
    ordered = np.sort(values)
    is_first = np.append(True, ordered[1:] != ordered[:-1])[: len(values)]
    places = np.empty(len(values), np.int32)
    places[order] = np.cumsum(is_first, dtype=np.int32)
    return ordered[is_first], np.subtract(places, 1, dtype=np.int64)


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """The order of the rows by columns of numbers from 0 to 2**31 - 1, the first column leading.

    Columns and positions are packed into as few keys as hold them, since sorting is much faster than ``np.argsort``.
    """
    places = np.arange(len(columns[0]))
    place_bits = len(places).bit_length()
    keys = []
    used = 64
    order = None
    for column in reversed(columns):
        bits = int(column.max(initial=0)).bit_length()
        if used + bits > 63:
            keys.append(np.zeros_like(places))
            used = place_bits
        keys[-1] |= np.left_shift(column, used, dtype=np.int64)
        used += bits
    for key in keys:
        ordered = key if order is None else key[order]
        ordered |= places
        ordered.sort()
        ordered &= 2**place_bits - 1
        order = ordered if order is None else order[ordered]
    return order


def find_distinct_rows(
    *columns: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The columns of the sorted distinct rows, the ``sort_order`` of all rows, and where each one's copies begin."""
    order = argsort_rows(*columns)
    ordered = [column[order] for column in columns]
    is_first = np.ones(len(order), bool)
    is_first[1:] = np.any([column[1:] != column[:-1] for column in ordered], axis=0)
    starts = np.flatnonzero(is_first)
    return [column[starts] for column in ordered], order, starts


def compute_row_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row begins in the flat array."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def compute_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_rows(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each row of whole numbers; 0 for an empty row."""
    sums = np.zeros(len(lengths), np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, compute_row_offsets(lengths)[filled], dtype=np.int64
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, one after the other."""
    return np.repeat(starts - compute_row_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Ragged data as an Arrow column."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values)
    )


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and row lengths of an Arrow column without nulls."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers: the finaliser of SplitMix64."""
    mixed = values.view(np.uint64)
    mixed = mixed ^ (mixed >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """``values % divisor``, by way of the quotient, which NumPy computes several times faster."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


class EncodedWords:
    """The words of many texts: ``codes`` point into the ``distinct`` spellings, and ``counts`` is per text.

    Whatever depends only on a word's spelling is computed once per distinct word. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = pieces.flatten().dictionary_encode()
        filled = pc.binary_length(pieces.flatten()).to_numpy() > 0
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[filled]
        self.counts = sum_rows(filled, pieces.value_lengths().to_numpy())

    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct spelling."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        ).view(np.int64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every run of ``width`` words within one text, and their number per text."""
        per_text = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(compute_row_offsets(self.counts), per_text), per_text


class SpanHasher:
    """Hashes any run of words, or of given hashes, in constant time, from prefix sums of a polynomial hash."""

    def __init__(self, items: EncodedWords | np.ndarray):
        hashes = (
            items
            if isinstance(items, np.ndarray)
            else items.distinct_hashes()[items.codes]
        ).view(np.uint64)
        size = len(hashes)
        powers = np.cumprod(np.full(size, ROLLING_BASE, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
        self._inverse_powers = np.cumprod(
            np.full(size, pow(ROLLING_BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, widths: int | np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + widths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


class UnionFind:
    """Union-find over the rows of a tile, so that a task emits a link per row instead of one per pair."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the rows pairwise."""
        while (apart := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[apart]]
            right = self._roots[right[apart]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(jumped := self._roots[self._roots], self._roots):
                self._roots = jumped

    def roots(self) -> np.ndarray:
        """The first row of each row's tree."""
        return self._roots
