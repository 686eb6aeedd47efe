"""Test the array helpers against pure-Python reference implementations."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm import arrays, shards
from cardlake.llm.quality_rules import text_statistics

INT64_ARRAYS = st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)).map(
    lambda row: np.array(row, np.int64)
)


@settings(deadline=None, database=None)
@given(INT64_ARRAYS, INT64_ARRAYS, st.integers(1, 70_000))
def test_helpers_match_reference_implementations(values, extra_keys, divisor):
    assert arrays.fast_mod(values, divisor).tolist() == [
        value % divisor for value in values.tolist()
    ]
    assert shards.unpack(shards.pack_columns(values)).tolist() == values.tolist()
    uniques, codes = arrays.factorize(values)
    assert (
        uniques.tolist() == sorted(set(values.tolist()))
        and uniques[codes].tolist() == values.tolist()
    )
    lookup_keys = np.append(extra_keys, values)
    code_by_value = dict(zip(values, codes))
    actual = shards.look_up(uniques, np.arange(len(uniques)), lookup_keys, -1)
    assert actual.tolist() == [code_by_value.get(key, -1) for key in lookup_keys]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-(2**31), 2**31 - 1))))
def test_sum_rows_handles_empty_rows_and_large_totals(rows):
    values, lengths = arrays.from_list_array(pa.array(rows, pa.list_(pa.int32())))
    assert arrays.sum_rows(values, lengths).tolist() == list(map(sum, rows))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 2**31 - 1)] * 4)))
def test_distinct_rows_round_trip_through_pack_and_unpack(rows):
    (shard_ids, *keys), order, starts = arrays.find_distinct_rows(
        *np.array(rows, np.int32).reshape(-1, 4).T
    )
    assert [rows[i] for i in order] == sorted(rows)
    actual = []
    for shard, payload in shards.pack_rows(
        shard_ids, keys, -np.diff(starts, append=len(rows))
    ).items():
        *deltas, negated_counts = shards.unpack(payload)
        actual += [
            ((shard, *key), -count)
            for *key, count in zip(*shards.decode_delta_keys(deltas), negated_counts)
        ]
    assert actual == sorted(Counter(rows).items())


def test_detects_repetition_without_rehashing_words():
    texts = pa.array(["a b c d e f g h x a b c d e f g h", "a b c d e f g h", None])
    with patch.object(
        arrays.EncodedWords, "distinct_hashes", side_effect=AssertionError
    ):
        assert text_statistics(texts, arrays.EncodedWords(texts))[
            "n_repeat_words"
        ].tolist() == [16, 0, 0]
