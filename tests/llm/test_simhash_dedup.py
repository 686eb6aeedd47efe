"""Test SimHash fingerprints, index lookups and connected components against brute-force implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cardlake.llm import simhash_dedup
from cardlake.llm.jobs import simhash_groups
from cardlake.llm.simhash_dedup import (
    GrayIndex,
    drop_near_duplicates,
    simhash_components,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import get_dataset_path


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(rows):
    fingerprints = {row[0]: reference_fingerprint(row[1]) for row in rows}
    ids = fingerprints.keys() - {None}
    roots = find_connected_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    return [(row[0], fingerprints[row[0]], roots.get(row[0])) for row in rows]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 64, 700])
@pytest.mark.parametrize("distance", [0, 3, 6])
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    monkeypatch, size, distance
):
    monkeypatch.setattr(simhash_dedup, "FRONTIER_ROWS", 500)
    rng = random.Random(size)
    centres = [rng.getrandbits(64) for _ in range(9)]
    fingerprints = [
        rng.choice(centres) ^ sum({1 << rng.randrange(64) for _ in range(n % 5)})
        for n in range(size)
    ]
    pair_batches = GrayIndex(np.array(fingerprints, np.uint64)).close_pairs(distance)
    actual = sorted(
        tuple(sorted(pair)) for left, right in pair_batches for pair in zip(left, right)
    )
    assert actual == [
        (a, b)
        for a, b in combinations(range(size), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]


@pytest.mark.parametrize(("size", "tables"), [(10**6, 4), (10**10, 10), (10**12, 20)])
def test_any_three_bit_flips_leave_at_least_one_key_unchanged(size, tables):
    masks = simhash_dedup.build_key_masks(size, 3)
    flips = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert len(masks) == tables and all(
        any(not mask & flipped for mask in masks) for flipped in flips
    )


@pytest.mark.parametrize("mean_bucket_rows", [2048, 1e-4])
def test_skewed_buckets_and_edge_case_rows(spark, monkeypatch, mean_bucket_rows):
    monkeypatch.setattr(simhash_dedup, "MEAN_BUCKET_ROWS", mean_bucket_rows)
    monkeypatch.setattr(simhash_dedup, "CHUNK_ROWS", 10)
    variants = [
        (seed, f"{generate_text(seed % 2, 300)} {generate_text(seed, seed % 9)}")
        for seed in range(160)
    ]
    rows = [*variants, (500, "One TWO"), (501, "one\n two "), *EDGE_CASE_ROWS]
    docs = add_conflicting_columns(documents(spark, rows))
    expected = reference_components(rows)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in simhash_components(docs).collect()
    ]
    assert Counter(actual) == Counter(expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {root for _, _, root in expected}
    )


def test_simhash_groups_match_reference_on_test_dataset(spark):
    rows = spark.read.parquet(
        f"{get_dataset_path('sf0.001')}/documents.parquet"
    ).collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in reference_components(rows)
    ]
    assert sorted(
        simhash_groups(spark, get_dataset_path("sf0.001")).collect()
    ) == sorted(expected)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
