"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Pieces are hash-partitioned into lanes of bounded size. Each lane is packed by one task, at the cost of about
one partly filled sequence, and the result does not depend on how the input was partitioned.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cardlake.llm.arrays import (
    from_list_array,
    concat_ranges,
    compute_row_indices,
    iter_text_blocks,
)
from cardlake.llm.tokenizing import build_broadcast_encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary"
# Target bytes of text per lane, including a fixed overhead per document.
LANE_BYTES = 2**24
DOCUMENT_BYTES = 64
ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int,
    open_bins: int = 1024,
) -> DataFrame:
    """Tokenise documents into pieces and assign each piece to a sequence of at most ``max_tokens``."""
    total_bytes = docs.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + DOCUMENT_BYTES)
    ).first()[0]
    pieces = tokenize_into_pieces(docs, tokenizer_path, eos_id, max_tokens)
    return pack_pieces(
        pieces, max_tokens, open_bins, lanes=math.ceil((total_bytes or 1) / LANE_BYTES)
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id`` and split the result into pieces of at most ``max_tokens``.

    Each output row has ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its ``length`` and its
    ``ids`` as little-endian uint32. A null or empty text yields only the EOS token. Every row is tokenised, including
    duplicates and rows with a null id.
    """
    encode = build_broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ids, token_counts = from_list_array(encode(block["text"]))
            ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype("<u4")
            pieces_per_doc = token_counts.astype(np.int64) // max_tokens + 1
            doc_indices = compute_row_indices(pieces_per_doc)
            piece_indices = concat_ranges(np.zeros_like(pieces_per_doc), pieces_per_doc)
            lengths = np.minimum(
                token_counts[doc_indices] + 1 - piece_indices * max_tokens, max_tokens
            )
            offsets = (np.append(0, np.cumsum(lengths)) * ID_BYTES).astype(np.int32)
            packed_ids = pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            )
            columns = [
                block["doc_id"].take(doc_indices),
                piece_indices.astype(np.int32),
                piece_indices * max_tokens,
                lengths,
                packed_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECES
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int, open_bins: int, lanes: int
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row from ``tokenize_into_pieces``. Pieces are contiguous from 0.

    Each lane is read in doc_id order, in buffers of ``2 * open_bins`` pieces. Each buffer is packed longest first,
    so that short pieces fill the gaps left by long ones. Ties keep their read order.
    """

    def pack_lane(lane_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        doc_order = np.lexsort(
            (lengths, rows["piece"].to_numpy(), rows["doc_id"].fill_null(0).to_numpy())
        )
        packing_order = doc_order[
            np.lexsort((-lengths[doc_order], np.arange(len(rows)) // (2 * open_bins)))
        ]
        bins = BestFitBins(max_tokens, open_bins)
        placements = np.empty((len(rows), 2), np.int64)
        placements[packing_order] = [
            bins.place(length) for length in lengths[packing_order].tolist()
        ]
        packed_pieces = rows.drop_columns("lane").append_column(
            "sequence_id", [placements[:, 0] * lanes + lane_key[0].as_py()]
        )
        return packed_pieces.append_column("offset", [placements[:, 1]])

    # Hash the content as well as the id, so that null or duplicate ids do not skew a lane.
    pieces_with_lane = pieces.withColumn(
        "lane", pmod(xxhash64("doc_id", "piece", "ids"), lit(lanes))
    )
    return pieces_with_lane.groupBy("lane").applyInArrow(
        pack_lane, f"{PIECES}, sequence_id long, offset long"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence from ``pack_pieces``, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class BestFitBins:
    """Best-fit packer with at most ``max_open_bins`` open bins. Bit f of a bitset is set if one has f free slots."""

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._bitset = self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the tightest-fitting open bin and return its bin id and offset.

        If none fits, open a new bin, first closing the fullest one if the limit is reached.
        """
        if candidate_bits := self._bitset >> length:
            free_space = length + _find_lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit:
                self._take(_find_lowest_set_bit(self._bitset))
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if remaining_space := free_space - length:
            self._by_free_space[remaining_space].append(bin_id)
            self._bitset |= 1 << remaining_space
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        self._open -= 1
        if len(self._by_free_space[free_space]) == 1:
            self._bitset ^= 1 << free_space
        return self._by_free_space[free_space].pop()


def _find_lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1
