"""Test that sequence packing round-trips exactly and that bitset bin packing matches a reference best fit."""

import os
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardlake.llm import packing, tokenizing
from cardlake.llm.jobs import packed_pieces
from cardlake.llm.packing import BestFitBins, assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_dataset_path


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, path, sequence_length):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), sequence_length)):
            yield doc_id, piece, start, token_ids[
                start : start + sequence_length
            ].tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bins_match_reference_bounded_best_fit(lengths, max_open_bins):
    bins = BestFitBins(20, max_open_bins)
    open_fills = []
    fill_by_bin = Counter()
    for length in lengths:
        best_fill = max((fill for fill in open_fills if fill + length <= 20), default=0)
        if best_fill or len(open_fills) == max_open_bins:
            open_fills.remove(best_fill or max(open_fills))
        if best_fill + length < 20:
            open_fills.append(best_fill + length)
        bin_id, offset = bins.place(length)
        assert offset == best_fill == fill_by_bin[bin_id]
        fill_by_bin[bin_id] += length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_across_multiple_lanes(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "LANE_BYTES", 50_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 255),
        (2, "a " * 256),
        *((seed, generate_text(seed, seed)) for seed in range(3, 90)),
    ]
    packed_df = pack_documents(
        add_conflicting_columns(documents(spark, rows)),
        tokenizer_path(name),
        1,
        256,
        open_bins=8,
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = []
    for row in packed_df.collect():
        token_bytes = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        actual.append((row.doc_id, row.piece, row.start, token_bytes))
    assert Counter(actual) == Counter(expected_pieces(rows, tokenizer_path(name), 256))
    assert sum(map(len, sequences.values())) == sum(len(piece[3]) for piece in actual)
    assert max(map(len, sequences.values())) == 4 * 256


def test_packs_supplied_documents_into_near_minimal_sequence_count(spark):
    rows = spark.read.parquet(
        f"{get_dataset_path('sf0.01')}/documents.parquet"
    ).collect()
    packed_rows = packed_pieces(spark, get_dataset_path("sf0.01")).collect()
    expected = {
        (*piece[:3], zlib.crc32(piece[3]))
        for piece in expected_pieces(rows, tokenizer_path(), 4096)
    }
    assert {
        (row.doc_id, row.piece, row.start, row.ids_crc32) for row in packed_rows
    } == expected
    assert (
        len({row.sequence_id for row in packed_rows})
        < sum(row.length for row in packed_rows) / 4096 + 2
    )


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), tokenizer_path(), 1, 16).isEmpty()


@pytest.mark.parametrize("added", [[], ["ing."]])
def test_fast_path_token_ids_match_full_tokenizer(spark, tmp_path, added):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.add_special_tokens(added)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    # Synthetic strings chosen to exercise tokenizer edge cases.
    texts = [f"{c} {c}{c} A{c}b {c}?! x.{c} J{c}" for c in map(chr, range(0x600))]
    texts += ["ΟΔΟΣ. İz it's 'TIS a<|endoftext|>. <|ENDOFTEXT|> Singing.", ""]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        tokenizing.build_broadcast_encoder(spark, path)(pa.array(texts)).to_pylist()
        == expected
    )


def test_plain_words_bypass_full_tokenizer(spark):
    encode = tokenizing.build_broadcast_encoder(spark, tokenizer_path())
    with patch.object(tokenizing, "_encode", wraps=tokenizing._encode) as encode_spy:
        encode(pa.array(["Grüße, dear WORLD!! it's 12"]))
    assert [
        word for call in encode_spy.call_args_list for word in call.args[1].to_pylist()
    ] == ["it's", "12"]
