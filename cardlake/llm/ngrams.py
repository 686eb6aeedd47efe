"""Word and trigram counting over a corpus.

A corpus has nearly as many distinct trigrams as tokens, so one row per trigram would be several times the size of the
text. Instead, words are encoded as small integer ids, and each text block emits one row per shard with its sorted
trigrams delta-encoded and compressed. A trigram u v w is stored as three columns in the order v, w, u, and a bigram
as one 64-bit key. Sharding by the middle word keeps the deltas small regardless of the shard count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, transform

from cardlake.llm import shards
from cardlake.llm.arrays import (
    EncodedWords,
    find_distinct_rows,
    from_list_array,
    factorize,
    fast_mod,
    find_run_starts,
    splitmix64,
    argsort_rows,
    iter_text_blocks,
    to_list_array,
)
from cardlake.llm.shards import (
    compute_response_order,
    deserialize,
    decode_delta_keys,
    look_up,
    pack_rows,
    build_lookup_requests,
    serialize,
    unpack,
)
from cardlake.operators.sizing import get_skew_split_count
from cardlake.sources.scratch import delete_materialized, materialize

ID_BITS = 31
ID_MASK = 2**ID_BITS - 1
BOUNDARY, UNKNOWN, FIRST_WORD = range(3)
# Three ids of this width can be bit-packed into one key, which compresses far better than their hash.
SHORT_ID_BITS = 21
# Offsets added to a word id to form the keys of its unigram and back-off weights. Both sort below all bigram keys.
WORD_KEYS = -(2**63)
BACK_OFF_KEYS = -(2**63) + 2**ID_BITS
BLOCKS = "block long, payload binary"
TALLIES = "kind long, key long, first long, count long, continued long, packet binary"
SHARD_TOKENS = 3_000_000
# Ids are assigned by descending frequency, so only a bigram with both ids below this can skew a shard.
COMMON_IDS = 256
# The word of rank r is at most 1/r of all tokens, so words beyond this many ids per shard cannot cause skew.
FREQUENT_IDS_PER_SHARD = 4


class CountKind(IntEnum):
    """Row type in the output of ``count_ngrams``. All but the first two are partial counts to be summed by key."""

    TRIGRAM = 0
    BIGRAM = 1
    COMMON_BIGRAM = 2
    WORD = 3
    TRIGRAM_SPECTRUM = 4
    BIGRAM_SPECTRUM = 5


@dataclass(frozen=True)
class Vocabulary:
    """Word-to-id mapping and corpus totals.

    The sorted ``hashes`` and the ``ids`` of the most frequent words are sent to every task as a cache.
    ``unknown_types`` distinct words are not cached; ``sharded_types`` of them have their ids stored as the weights
    of ``shards``.
    """

    hashes: np.ndarray
    ids: np.ndarray
    shards: DataFrame
    shard_count: int
    sharded_types: int
    unknown_types: int
    tokens: int

    def __len__(self) -> int:
        return self.cached_ids + self.sharded_types

    @property
    def cached_ids(self) -> int:
        """Exclusive upper bound of the cached ids. All remaining ids are stored in the shards."""
        return FIRST_WORD + len(self.ids)


@dataclass(frozen=True)
class ShardRouter:
    """Assigns each trigram to a shard.

    Trigrams are partitioned by middle word. To avoid skew, those with a cached, frequent middle word are partitioned
    by their last bigram instead, and those that also end in a common bigram are spread across all shards.
    """

    shard_count: int
    cached_ids: int

    def __call__(
        self, second_ids: np.ndarray, third_ids: np.ndarray, first_ids: np.ndarray
    ) -> np.ndarray:
        is_frequent = second_ids < min(
            self.cached_ids, max(COMMON_IDS, FREQUENT_IDS_PER_SHARD * self.shard_count)
        )
        shard_keys = build_bigram_keys(second_ids, third_ids * is_frequent)
        shard_keys += np.multiply(
            first_ids * (is_frequent & is_common_bigram(second_ids, third_ids)),
            COMMON_IDS,
            dtype=np.int64,
        )
        return fast_mod(splitmix64(shard_keys), self.shard_count).astype(np.int32)


class TextMetrics(NamedTuple):
    """Extra columns to compute from each block's texts and words while they are in memory."""

    schema: str
    compute: Callable[[pa.Array, EncodedWords], dict[str, np.ndarray]]


class Corpus:
    """Documents to score (``doc_id``, ``lang`` and ``text``) and the metrics to compute for them.

    If a model is trained on the corpus, the word ids stay on disk until the corpus is scored, so scoring with that
    model does not read or tokenise the texts again.
    """

    def __init__(self, docs: DataFrame, metrics: TextMetrics | None = None):
        self.docs = docs.select(
            col("doc_id").cast("long"), col("lang").cast("string"), "text"
        )
        self.measures = metrics
        self.waves = shards.split_into_waves(self.docs, "doc_id")
        self._vocabulary: Vocabulary | None = None
        self._kept: list[DataFrame] = []

    def keep_blocks(self, vocabulary: Vocabulary) -> list[DataFrame]:
        """Run ``encode_words`` on all texts and cache the blocks for ``take_blocks``, replacing any earlier ones."""
        delete_materialized(*self._release())
        # Use larger waves: each one scans all texts, and small waves save little space when all blocks are retained.
        waves = shards.split_into_waves(self.docs, "doc_id", merged=2)
        self._vocabulary, self._kept = vocabulary, list(self._number(waves, vocabulary))
        return self._kept

    def take_blocks(self, vocabulary: Vocabulary) -> Iterator[DataFrame]:
        """Return the blocks cached for this vocabulary, or encode each wave lazily. The caller must delete them."""
        cached_blocks = self._release()
        if cached_blocks and vocabulary is self._vocabulary:
            return iter(cached_blocks)
        delete_materialized(*cached_blocks)
        return self._number(self.waves, vocabulary)

    def _number(
        self, waves: list[DataFrame], vocabulary: Vocabulary
    ) -> Iterator[DataFrame]:
        compute_metrics = self.measures.compute if self.measures else None
        return (
            encode_words(wave, vocabulary, compute_metrics, len(self.waves))
            for wave in waves
        )

    def _release(self) -> list[DataFrame]:
        cached_blocks, self._kept = self._kept, []
        return cached_blocks


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``hash`` and ``count`` of each distinct word in ``text`` as a materialized DataFrame."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks = (
                EncodedWords(block["text"]) for block in iter_text_blocks([batch])
            )
            block_counts = [
                [
                    words.distinct_hashes(),
                    np.bincount(words.codes, None, len(words.distinct)),
                ]
                for words in blocks
            ]
            hashes, counts = _sum_by_key(*map(np.concatenate, zip(*block_counts)))
            yield pa.record_batch({"hash": hashes, "count": counts}).filter(counts > 0)

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "hash long, count long"
    )
    return materialize(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )


def build_vocabulary(words: DataFrame, max_words: int, min_count: int) -> Vocabulary:
    """Assign an id to each word from ``count_words`` that occurs at least ``min_count`` times.

    Up to ``max_words`` of the most frequent words are cached. Words tied on count are all cached or all left out.
    """
    if max_words < 1:
        raise ValueError("the cache must have room for a word")
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct counts.
    histogram = (
        words.groupBy("count")
        .agg(count("*").alias("types"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts = histogram["count"].to_numpy()
    types = histogram["types"].to_numpy()
    known_types = int(types[counts >= min_count].sum())
    if known_types > ID_MASK // 2:
        raise ValueError(f"{known_types} words are too many for ids of {ID_BITS} bits")
    min_cached_count = max(
        int(counts[np.cumsum(types) > max_words].max(initial=0)) + 1, min_count
    )
    cached_words = (
        words.filter(col("count") >= min_cached_count).toArrow().sort_by("hash")
    )
    ids = FIRST_WORD + np.argsort(
        np.argsort(-cached_words["count"].to_numpy(), kind="stable")
    ).astype(np.int32)

    sharded_words = words.filter(col("count").between(min_count, min_cached_count - 1))
    sharded_types = known_types - len(ids)
    shard_count = shards.compute_shard_count(sharded_words, sharded_types)
    shard_table = shards.build_shard_table(
        sharded_words.toDF("key", "weight"), pmod("key", lit(shard_count))
    )
    # Interleave the uncached ids across shards so that each shard can assign its own independently.
    sharded_ids = transform(
        "hashes",
        lambda _, index: FIRST_WORD + len(ids) + col("shard") + index * shard_count,
    )
    shard_table = materialize(
        shard_table.withColumn("weights", sharded_ids.cast("array<int>"))
    )
    totals = sharded_types, int(types.sum()) - len(ids), int(counts @ types)
    return Vocabulary(
        cached_words["hash"].to_numpy(), ids, shard_table, shard_count, *totals
    )


def encode_words(
    texts: DataFrame,
    vocabulary: Vocabulary,
    compute_metrics: (
        Callable[[pa.Array, EncodedWords], dict[str, np.ndarray]] | None
    ) = None,
    waves: int = 1,
) -> DataFrame:
    """Replace ``text`` with word ``ids``, add any metrics, and materialize the rows as serialized ``BLOCKS``.

    ``waves`` is the total number of waves, of which ``texts`` is one.
    """
    cache_hashes = vocabulary.hashes
    cache_values = vocabulary.ids
    cached_ids = vocabulary.cached_ids
    shard_count = vocabulary.shard_count
    passthrough_columns = [name for name in texts.columns if name != "text"]

    def tokenize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, dict, EncodedWords]]:
        for block_id, block in enumerate(
            iter_text_blocks(batches), start=TaskContext.get().partitionId() << 32
        ):
            words = EncodedWords(block["text"])
            metrics = compute_metrics(block["text"], words) if compute_metrics else {}
            yield block_id, {
                name: block[name] for name in passthrough_columns
            } | metrics, words

    def build_payload(columns: dict, ids: np.ndarray, counts: np.ndarray) -> bytes:
        return serialize(
            pa.table(columns | {"ids": to_list_array(ids.astype(np.int32), counts)})
        )

    def encode_from_cache(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, columns, words in tokenize_blocks(batches):
            ids = look_up(cache_hashes, cache_values, words.distinct_hashes(), UNKNOWN)
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "payload": [build_payload(columns, ids[words.codes], words.counts)],
                }
            )

    def emit_blocks_and_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, columns, words in tokenize_blocks(batches):
            word_hashes = words.distinct_hashes()
            ids = look_up(cache_hashes, cache_values, word_hashes, UNKNOWN)
            missing_keys, key_indices = factorize(word_hashes[ids == UNKNOWN])
            # Give each cache miss a placeholder id based on the position of its lookup response.
            ids[ids == UNKNOWN] = (
                cached_ids
                + np.argsort(compute_response_order(missing_keys, shard_count))[
                    key_indices
                ]
            )
            yield shards.build_messages(
                block_id,
                [None],
                [build_payload(columns, ids[words.codes], words.counts)],
            )
            yield build_lookup_requests(block_id, missing_keys, shard_count)

    def resolve_ids(block_id: int, rows: pa.Table, responses: np.ndarray) -> pa.Table:
        provisional_ids, counts = from_list_array(rows["ids"].combine_chunks())
        ids = np.append(
            np.arange(cached_ids), np.where(responses == 0, UNKNOWN, responses)
        )[provisional_ids]
        columns = dict(zip(rows.column_names, rows.columns))
        return pa.table(
            {"block": [block_id], "payload": [build_payload(columns, ids, counts)]}
        )

    if not vocabulary.sharded_types:
        return shards.store_blocks(texts.mapInArrow(encode_from_cache, BLOCKS), waves)
    messages = shards.store_blocks(
        texts.mapInArrow(emit_blocks_and_requests, shards.MESSAGES), waves
    )
    is_request = col("shard").isNotNull()
    blocks = messages.filter(~is_request)
    requests = messages.filter(is_request)
    resolved_blocks = shards.map_answers(
        blocks, requests, vocabulary.shards, shards.answer_hashes, resolve_ids, BLOCKS
    )
    encoded_blocks = shards.store_blocks(resolved_blocks, waves)
    delete_materialized(messages)
    return encoded_blocks


def count_ngrams(
    texts: DataFrame | Corpus, vocabulary: Vocabulary, min_count: int
) -> list[DataFrame]:
    """Count n-grams and return materialized DataFrames with the ``TALLIES`` schema.

    ``continued`` is the continuation count: the number of distinct words that precede the key. Trigrams and bigrams
    seen fewer than ``min_count`` times get no row but still contribute to all other statistics. Spectrum rows hold
    the counts of counts for 1 to 4. Every shard has counts for much of the vocabulary, so these are packed into one
    ``packet`` per word partition for ``aggregate_word_counts``. Word counts and the bigram spectrum exclude common
    bigrams, which are split across shards.
    """
    if isinstance(texts, Corpus):
        return _count_blocks(
            texts.keep_blocks(vocabulary), len(texts.waves), vocabulary, min_count
        )
    text_waves = shards.split_into_waves(texts.select("text"), "text")
    encoded_blocks = [
        encode_words(wave, vocabulary, waves=len(text_waves)) for wave in text_waves
    ]
    ngram_counts = _count_blocks(encoded_blocks, len(text_waves), vocabulary, min_count)
    delete_materialized(*encoded_blocks)
    return ngram_counts


def aggregate_word_counts(ngram_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate the packets from ``count_ngrams`` into ``kind``, ``key``, ``count`` and ``continued`` per word.

    A word's ``count`` is the sum of ``continued`` over the bigrams that start with it.
    """
    partition_count = vocabulary.shard_count

    def sum_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 0), np.int64)
        for partition_id, packet in (
            row for batch in batches for row in zip(batch["key"], batch["packet"])
        ):
            deltas, *count_columns = unpack(packet.as_py())
            indices = np.cumsum(deltas)
            if (padding := indices[-1] + 1 - sums.shape[1]) > 0:
                sums = np.pad(sums, [(0, 0), (0, padding)])
            for totals, counts in zip(sums, count_columns):
                np.add.at(totals, indices, counts)
        nonzero_indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [
                nonzero_indices * partition_count + partition_id.as_py(),
                *sums[:, nonzero_indices],
            ],
            ["key", "count", "continued"],
        )

    packets = ngram_counts.filter(col("kind") == CountKind.WORD.value).select(
        "key", "packet"
    )
    word_counts = packets.groupBy("key").applyInArrow(
        sum_packets, "key long, count long, continued long"
    )
    return word_counts.withColumn("kind", lit(CountKind.WORD.value))


def extract_trigrams(
    ids: np.ndarray, word_counts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the second, third and first word id of each trigram, and the trigram count per text.

    Each text is padded with two boundary tokens at either end. A text without words has no trigrams.
    """
    trigrams_per_text = np.where(word_counts > 0, word_counts + 2, 0)
    padded_ids = np.full(trigrams_per_text.sum() + 2, BOUNDARY, np.int32)
    boundary_offsets = np.append(0, np.cumsum(trigrams_per_text))
    is_word = np.ones(len(padded_ids), bool)
    is_word[boundary_offsets] = is_word[boundary_offsets + 1] = False
    padded_ids[is_word] = ids
    return [padded_ids[1:-1], padded_ids[2:], padded_ids[:-2]], trigrams_per_text


def build_bigram_keys(second_ids: np.ndarray, third_ids: np.ndarray) -> np.ndarray:
    """Pack the last two word ids of each trigram into one key."""
    return np.left_shift(second_ids, ID_BITS, dtype=np.int64) | third_ids


def is_common_bigram(second_ids: np.ndarray, third_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the trigrams that end in a common bigram."""
    return (second_ids < COMMON_IDS) & (third_ids < COMMON_IDS)


def build_trigram_keys(
    second_ids: np.ndarray, third_ids: np.ndarray, first_ids: np.ndarray
) -> np.ndarray:
    """Build one key per trigram of 64-bit ids: bit-packed if each id fits in ``SHORT_ID_BITS``, otherwise hashed."""
    keys = second_ids << 2 * SHORT_ID_BITS | third_ids << SHORT_ID_BITS | first_ids
    if len(
        overflow := np.flatnonzero(
            (first_ids | second_ids | third_ids) >= 2**SHORT_ID_BITS
        )
    ):
        keys[overflow] = splitmix64(
            splitmix64(build_bigram_keys(second_ids[overflow], third_ids[overflow]))
            + first_ids[overflow]
        )
    return keys


def compute_counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return how many of the counts equal 0, 1, 2, 3 and 4."""
    return np.bincount(counts[counts < 5], minlength=5)


def _count_blocks(
    encoded_blocks: list[DataFrame], waves: int, vocabulary: Vocabulary, min_count: int
) -> list[DataFrame]:
    spark = encoded_blocks[0].sparkSession
    partition_count = vocabulary.shard_count
    blocks = reduce(DataFrame.union, encoded_blocks).coalesce(
        shards.compute_tasks_per_wave(spark, waves)
    )
    shard_count = max(
        get_skew_split_count(spark), math.ceil(vocabulary.tokens / SHARD_TOKENS)
    )
    router = ShardRouter(shard_count, vocabulary.cached_ids)
    return [
        materialize(
            _count_wave(blocks, wave, waves, router, min_count, partition_count)
        )
        for wave in range(waves)
    ]


def _count_wave(
    blocks: DataFrame,
    wave: int,
    waves: int,
    router: ShardRouter,
    min_count: int,
    partition_count: int,
) -> DataFrame:
    """Count the n-grams of one wave's shards, splitting the word counts into ``partition_count`` partitions.

    Trigrams with the same last bigram go to the same shard (unless the bigram is common), which can then count their
    distinct first words.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            deserialize(payload.as_py())
            for batch in batches
            for payload in batch["payload"]
        ):
            trigrams, _ = extract_trigrams(
                *from_list_array(rows["ids"].combine_chunks())
            )
            shard_ids = router(*trigrams)
            in_wave = np.flatnonzero(fast_mod(shard_ids, waves) == wave)
            (shard_ids, *trigrams), _, starts = find_distinct_rows(
                *(column[in_wave] for column in (shard_ids, *trigrams))
            )
            packets = pack_rows(
                shard_ids, trigrams, np.diff(starts, append=len(in_wave))
            )
            columns = [
                pa.array(packets, pa.int64()),
                pa.array(packets.values(), pa.binary()),
            ]
            yield pa.record_batch(columns, ["shard", "packet"])

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts, buffered_rows = [], 0
        for packet in (
            packet.as_py() for batch in batches for packet in batch["packet"]
        ):
            *deltas, counts = unpack(packet)
            partial_counts.append(
                [
                    *(column.astype(np.int32) for column in decode_delta_keys(deltas)),
                    counts.copy(),
                ]
            )
            if (buffered_rows := buffered_rows + len(counts)) > SHARD_TOKENS:
                partial_counts = [_sum_trigrams(partial_counts)]
                buffered_rows = 0
        second_ids, third_ids, first_ids, counts = _sum_trigrams(partial_counts)
        yield from _count_shard(
            build_bigram_keys(second_ids, third_ids),
            first_ids,
            counts,
            min_count,
            partition_count,
        )

    return (
        blocks.mapInArrow(emit_partial_counts, "shard long, packet binary")
        .groupBy("shard")
        .applyInArrow(merge_partial_counts, TALLIES)
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return [keys[order[starts]], np.add.reduceat(counts[order], starts)]


def _sum_trigrams(partial_counts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum the partial counts by trigram. Clears the input list to free memory for the sort."""
    *trigrams, counts = map(np.concatenate, zip(*partial_counts))
    partial_counts.clear()
    trigrams, order, starts = find_distinct_rows(*trigrams)
    return [*trigrams, np.add.reduceat(counts[order], starts)]


def _count_shard(
    keys: np.ndarray,
    first_ids: np.ndarray,
    counts: np.ndarray,
    min_count: int,
    partition_count: int,
) -> Iterator[pa.RecordBatch]:
    starts = find_run_starts(keys)
    bigrams = keys[starts]
    bigram_counts = np.add.reduceat(counts, starts)
    continuation_counts = np.diff(starts, append=len(keys))
    is_common = is_common_bigram(bigrams >> ID_BITS, bigrams & ID_MASK)
    trigram_spectrum = compute_counts_of_counts(counts)
    bigram_spectrum = compute_counts_of_counts(continuation_counts[~is_common])
    for kind, mask, *columns in (
        (CountKind.TRIGRAM, counts >= min_count, keys, first_ids, counts, 0),
        (
            CountKind.BIGRAM,
            ~is_common & (bigram_counts >= min_count),
            bigrams,
            0,
            bigram_counts,
            continuation_counts,
        ),
        (
            CountKind.COMMON_BIGRAM,
            is_common,
            bigrams,
            0,
            bigram_counts,
            continuation_counts,
        ),
        (
            CountKind.TRIGRAM_SPECTRUM,
            trigram_spectrum > 0,
            np.arange(5),
            0,
            trigram_spectrum,
            0,
        ),
        (
            CountKind.BIGRAM_SPECTRUM,
            bigram_spectrum > 0,
            np.arange(5),
            0,
            bigram_spectrum,
            0,
        ),
    ):
        yield _build_count_batch(kind, mask, columns, pa.nulls(mask.sum(), pa.binary()))
    packets = _pack_words(
        bigrams[~is_common], continuation_counts[~is_common], partition_count
    )
    payloads = pa.array(packets.values(), pa.binary())
    yield _build_count_batch(
        CountKind.WORD, np.ones(len(packets), bool), [list(packets), 0, 0, 0], payloads
    )


def _build_count_batch(
    kind: CountKind, mask: np.ndarray, columns: list, packets: pa.Array
) -> pa.RecordBatch:
    filtered_columns = [
        np.broadcast_to(column, len(mask))[mask].astype(np.int64)
        for column in (kind.value, *columns)
    ]
    return pa.record_batch(
        [*filtered_columns, packets],
        ["kind", "key", "first", "count", "continued", "packet"],
    )


def _pack_words(
    bigrams: np.ndarray, continuation_counts: np.ndarray, partition_count: int
) -> dict[int, bytes]:
    """Pack the counts of words that start or end the sorted bigrams, partitioned by id modulo ``partition_count``."""
    starts = find_run_starts(bigrams >> ID_BITS)
    prefix_ids = bigrams[starts] >> ID_BITS
    prefix_counts = np.add.reduceat(continuation_counts, starts)
    suffix_ids, suffix_counts = np.unique(bigrams & ID_MASK, return_counts=True)
    indices, partition_ids = np.divmod(
        np.append(prefix_ids, suffix_ids), partition_count
    )
    order = argsort_rows(partition_ids, indices)
    count_columns = [
        np.pad(prefix_counts, (0, len(suffix_counts))),
        np.pad(suffix_counts, (len(prefix_counts), 0)),
    ]
    return pack_rows(
        partition_ids[order],
        [indices[order]],
        *(counts[order] for counts in count_columns),
    )
