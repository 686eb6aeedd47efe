"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998), estimated from counts computed in Spark.

Each n-gram is stored with a single weight: its log2 probability gain over backing off, plus its own back-off weight
as a context. The log probability of a text is then the sum of the weights of its n-grams found in the model, so each
n-gram can be looked up independently in its shard.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log2,
    rint,
    shiftleft,
    shiftright,
)

from cardlake.llm import ngrams
from cardlake.llm.ngrams import (
    COMMON_IDS,
    ID_BITS,
    ID_MASK,
    Corpus,
    ShardRouter,
    CountKind,
    Vocabulary,
    build_trigram_keys,
)
from cardlake.llm.shards import build_shard_table, compute_shard_count
from cardlake.operators.joins import lookup_join
from cardlake.sources.scratch import delete_materialized, materialize
from cardlake.sources.tables import read_table, store

# Fixed-point scale. Weights are stored as integers so that their sums do not depend on summation order.
UNITS_PER_BIT = 4096
DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trigram model with in-memory log probabilities and back-off weights for cached ids, and shards in Spark.

    ``shards`` holds the n-gram weights and both weights of each uncached word, and grows with the corpus. It has one
    row per non-empty ``shard``, with sorted ``hashes`` and their ``weights``. Each entry is co-located with the
    trigrams that need it. Every shard would need the common bigrams, so they are stored in the square matrix
    ``common_weights`` instead.
    """

    vocabulary: Vocabulary
    word_weights: np.ndarray
    word_back_offs: np.ndarray
    common_weights: np.ndarray
    shards: DataFrame
    shard_count: int


def train_model(
    texts: DataFrame | Corpus, max_words: int = 2**17, min_count: int = 5
) -> KneserNeyModel:
    """Train the model on the full ``text`` of every row, ignoring null texts and texts without words.

    Every word seen at least ``min_count`` times gets its own n-grams, with no limit on vocabulary size. Rarer words
    share the probability of a single unknown class uniformly. N-grams below ``min_count`` are pruned and their mass
    goes to the lower order, which also keeps a text from scoring well merely because it was in the training data.

    ``max_words`` is the size of the frequent-word cache sent to every task. It does not affect scores.
    Pass a ``Corpus`` if the same texts will also be scored, which saves one pass over them.
    """
    word_counts = ngrams.count_words(texts.docs if isinstance(texts, Corpus) else texts)
    vocabulary = ngrams.build_vocabulary(word_counts, max_words, min_count)
    delete_materialized(word_counts)

    count_batches = ngrams.count_ngrams(texts, vocabulary, min_count)
    ngram_counts = reduce(DataFrame.union, count_batches)
    kind = col("kind")
    sum_exprs = [F.sum(name).alias(name) for name in ("count", "continued")]
    grouped = ngram_counts.filter(
        (kind > CountKind.BIGRAM.value) & (kind != CountKind.WORD.value)
    ).groupBy("kind", "key")
    totals = materialize(
        grouped.agg(*sum_exprs).unionByName(
            ngrams.aggregate_word_counts(ngram_counts, vocabulary)
        )
    )
    # Safe to collect: without the word rows, this is a few rows plus one per common bigram, regardless of corpus size.
    bigram_counts_of_counts, trigram_counts_of_counts = _get_counts_of_counts(
        totals.filter(kind != CountKind.WORD.value).toArrow()
    )

    common_bigrams = totals.filter(
        (kind == CountKind.COMMON_BIGRAM.value) & (col("count") >= min_count)
    )
    bigrams = (
        ngram_counts.filter(kind == CountKind.BIGRAM.value)
        .drop("first", "packet")
        .unionByName(common_bigrams)
    )
    bigrams = bigrams.select(
        "key", "count", _apply_discount("continued", bigram_counts_of_counts)
    )
    trigrams = ngram_counts.filter(kind == CountKind.TRIGRAM.value)
    trigrams = trigrams.select(
        "key", "first", _apply_discount("count", trigram_counts_of_counts)
    )

    word_stats = materialize(_compute_word_statistics(totals, bigrams))
    word_probs, uniform_prob = _compute_word_probabilities(word_stats, len(vocabulary))
    bigram_probs = materialize(
        _with_backoff_mass(_compute_bigram_probabilities(bigrams, word_probs), trigrams)
    )
    is_cached = col("word") < vocabulary.cached_ids
    gains = _compute_ngram_gains(bigram_probs, trigrams)
    for key_offset, name in (
        (ngrams.WORD_KEYS, "unigram"),
        (ngrams.BACK_OFF_KEYS, "back_off"),
    ):
        word_cols = shiftleft("word", ID_BITS), lit(0), col("word") + key_offset, name
        gains = gains.union(word_probs.filter(~is_cached).select(*word_cols))
    weights = materialize(
        gains.withColumn("weight", rint(log2("gain") * UNITS_PER_BIT).cast("int")).drop(
            "gain"
        )
    )
    delete_materialized(*count_batches, totals, bigram_probs)
    router = ShardRouter(
        compute_shard_count(weights, weights.count()), vocabulary.cached_ids
    )
    common_weights, shards = _shard_weights(weights, router)
    cached_words = word_probs.filter(is_cached).toArrow()
    delete_materialized(word_stats, weights)

    cache = np.tile([[uniform_prob], [1.0]], vocabulary.cached_ids)
    cache[:, cached_words["word"].to_numpy()] = (
        cached_words["unigram"].to_numpy(),
        cached_words["back_off"].to_numpy(),
    )
    # Reserve one extra word type for unseen words.
    cache[0, ngrams.UNKNOWN] /= vocabulary.unknown_types - vocabulary.sharded_types + 1
    word_weights, word_back_offs = np.rint(np.log2(cache) * UNITS_PER_BIT).astype(
        np.int32
    )
    return KneserNeyModel(
        vocabulary,
        word_weights,
        word_back_offs,
        common_weights,
        shards,
        router.shard_count,
    )


def save_model(model: KneserNeyModel, path: str) -> None:
    """Overwrite ``path`` with a single table of the weight shards, the vocabulary shards and one row for the cache."""
    vocabulary = model.vocabulary
    corpus_totals = [
        vocabulary.shard_count,
        vocabulary.sharded_types,
        vocabulary.unknown_types,
        vocabulary.tokens,
    ]
    cache_data = {
        "hashes": [vocabulary.hashes],
        "ids": [vocabulary.ids],
        "weights": [model.word_weights],
        "back_offs": [model.word_back_offs],
        "common_weights": [model.common_weights.ravel()],
        "totals": [[*corpus_totals, model.shard_count]],
    }
    cache_df = model.shards.sparkSession.createDataFrame(pa.table(cache_data))
    vocab_shards = vocabulary.shards.withColumn("holds_ids", lit(True))
    shards = model.shards.withColumn("holds_ids", lit(False)).unionByName(vocab_shards)
    store(shards.unionByName(cache_df, allowMissingColumns=True), path)


def load_model(spark: SparkSession, path: str) -> KneserNeyModel:
    """Load the model that ``save_model`` wrote to ``path``."""
    model_df = read_table(spark, path)
    is_vocab_shard = col("holds_ids")
    cache_cols = "hashes", "ids", "weights", "back_offs", "common_weights", "totals"
    cache = model_df.filter(is_vocab_shard.isNull()).select(*cache_cols).toArrow()
    hashes, ids, weights, back_offs, common_weights, totals = (
        column[0].values.to_numpy() for column in cache.columns
    )
    *corpus_totals, shard_count = totals.tolist()
    vocab_shards, shards = (
        model_df.filter(condition).select("shard", "hashes", "weights")
        for condition in (is_vocab_shard, ~is_vocab_shard)
    )
    vocabulary = Vocabulary(hashes, ids, vocab_shards, *corpus_totals)
    return KneserNeyModel(
        vocabulary,
        weights,
        back_offs,
        common_weights.reshape(COMMON_IDS, COMMON_IDS),
        shards,
        shard_count,
    )


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return the discounts for counts of 0, 1, 2 and 3+, or the defaults if they cannot be estimated."""
    if counts_of_counts[1:].all():
        counts = np.arange(1, 4)
        estimates = (
            counts
            - (counts + 1)
            * counts_of_counts[1]
            / (counts_of_counts[1] + 2 * counts_of_counts[2])
            * counts_of_counts[2:]
            / counts_of_counts[1:4]
        )
        if (estimates > 0).all():
            return np.append(0, estimates)
    return np.array(DEFAULT_DISCOUNTS)


def _get_counts_of_counts(totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    def get_column(kind: CountKind, name: str) -> np.ndarray:
        return totals[name].filter(pc.equal(totals["kind"], kind.value)).to_numpy()

    def build_histogram(kind: CountKind) -> np.ndarray:
        return np.bincount(
            get_column(kind, "key"), get_column(kind, "count"), len(common_histogram)
        ).astype(np.int64)

    common_histogram = ngrams.compute_counts_of_counts(
        get_column(CountKind.COMMON_BIGRAM, "continued")
    )
    return common_histogram + build_histogram(
        CountKind.BIGRAM_SPECTRUM
    ), build_histogram(CountKind.TRIGRAM_SPECTRUM)


def _apply_discount(count_col: str, counts_of_counts: np.ndarray) -> Column:
    return (
        col(count_col)
        - lit(discounts(counts_of_counts).tolist())[least(count_col, lit(3))]
    ).alias("mass")


def _compute_word_statistics(totals: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Aggregate bigram statistics per ``word``.

    ``begun`` is the total mass of the bigrams that start with the word, and ``listed`` is the discounted mass of those
    retained after pruning. ``ended`` is the number of distinct bigrams that end with it (its continuation count).
    """
    kind = col("kind")
    first_id = shiftright("key", ID_BITS)
    second_id = col("key").bitwiseAND(ID_MASK)
    common_bigrams = totals.filter(kind == CountKind.COMMON_BIGRAM.value)
    zero = lit(0)
    stat_cols = ("begun", "ended", "listed")
    return (
        totals.filter(kind == CountKind.WORD.value)
        .select("key", "count", "continued", zero)
        .union(common_bigrams.select(first_id, "continued", zero, zero))
        .union(common_bigrams.select(second_id, zero, lit(1), zero))
        .union(bigrams.select(first_id, zero, zero, "mass"))
        .toDF("word", *stat_cols)
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in stat_cols))
    )


def _compute_word_probabilities(
    word_stats: DataFrame, vocab_size: int
) -> tuple[DataFrame, float]:
    """Return each word's ``unigram`` probability and ``back_off`` weight, and the probability of an unseen id.

    The back-off weight is the fraction of the word's context mass that is not assigned to its retained bigrams.
    """
    continuation_count = col("ended")
    total, *counts_of_counts = word_stats.agg(
        F.sum(continuation_count),
        *(count_if(continuation_count == count) for count in range(5))
    ).first()
    discounted_prob = _apply_discount("ended", np.array(counts_of_counts)) / (
        total or 1
    )
    uniform_prob = (
        1 - (word_stats.agg(F.sum(discounted_prob)).first()[0] or 0)
    ) / vocab_size
    back_off = 1 - col("listed") / greatest("begun", lit(1))
    word_probs = word_stats.select(
        "word",
        "begun",
        (discounted_prob + uniform_prob).alias("unigram"),
        back_off.alias("back_off"),
    )
    return word_probs, uniform_prob


def _compute_bigram_probabilities(
    bigrams: DataFrame, word_probs: DataFrame
) -> DataFrame:
    unpacked = bigrams.withColumns(
        {"word": shiftright("key", ID_BITS), "next": col("key").bitwiseAND(ID_MASK)}
    )
    joined = lookup_join(unpacked, word_probs.drop("unigram"), ["word"])
    joined = lookup_join(
        joined,
        word_probs.select(col("word").alias("next"), "unigram"),
        ["next"],
        like=unpacked,
    )
    back_off_prob = col("back_off") * col("unigram")
    probability = back_off_prob + col("mass") / col("begun")
    output_cols = probability.alias("probability"), (probability / back_off_prob).alias(
        "gain"
    )
    return joined.select(col("key").alias("bigram"), "count", *output_cols)


def _compute_ngram_gains(bigrams: DataFrame, trigrams: DataFrame) -> DataFrame:
    """Return the ``ending``, ``first`` word, ``key`` and ``gain`` of every bigram and trigram.

    Bigram keys are bitwise inverted to distinguish them from trigram keys.
    """

    @arrow_udf("long")
    def compute_trigram_key(suffix_keys: pa.Array, first_ids: pa.Array) -> pa.Array:
        return pa.array(
            build_trigram_keys(*_unpack_trigram_columns(suffix_keys, first_ids))
        )

    with_context = trigrams.withColumn("bigram", _context())
    joined = lookup_join(
        with_context, bigrams.select("bigram", "left_over"), ["bigram"]
    )
    joined = lookup_join(
        joined,
        bigrams.select(col("bigram").alias("key"), "probability"),
        ["key"],
        like=with_context,
    )
    gain = 1 + col("mass") / (col("left_over") * col("probability"))
    trigram_cols = (
        col("key").alias("ending"),
        "first",
        compute_trigram_key("key", "first").alias("key"),
        gain.alias("gain"),
    )
    bigram_cols = (
        "bigram",
        lit(0),
        bitwise_not("bigram"),
        col("gain") * col("left_over") / col("count"),
    )
    return joined.select(*trigram_cols).union(bigrams.select(*bigram_cols))


def _shard_weights(
    weights: DataFrame, router: ShardRouter
) -> tuple[np.ndarray, DataFrame]:
    """Return a matrix of common bigram weights indexed by word ids, and materialized shards of all other weights."""

    @arrow_udf("long")
    def assign_shard(suffix_keys: pa.Array, first_ids: pa.Array) -> pa.Array:
        return pa.array(
            router(*_unpack_trigram_columns(suffix_keys, first_ids)), pa.int64()
        )

    second_id = shiftright("ending", ID_BITS)
    third_id = col("ending").bitwiseAND(ID_MASK)
    is_common = (col("key") == bitwise_not("ending")) & (
        greatest(second_id, third_id) < COMMON_IDS
    )
    second_ids, third_ids, values = (
        weights.filter(is_common)
        .select(second_id, third_id, "weight")
        .toArrow()
        .columns
    )
    common_weights = np.zeros((COMMON_IDS, COMMON_IDS), np.int32)
    common_weights[second_ids.to_numpy(), third_ids.to_numpy()] = values.to_numpy()
    return common_weights, materialize(
        build_shard_table(weights.filter(~is_common), assign_shard("ending", "first"))
    )


def _unpack_trigram_columns(
    suffix_keys: pa.Array, first_ids: pa.Array
) -> list[np.ndarray]:
    return [
        suffix_keys.to_numpy() >> ID_BITS,
        suffix_keys.to_numpy() & ID_MASK,
        first_ids.to_numpy(),
    ]


def _with_backoff_mass(bigrams: DataFrame, trigrams: DataFrame) -> DataFrame:
    """Add ``left_over``: each bigram's count minus the discounted mass of the retained trigrams that extend it."""
    retained_mass = trigrams.groupBy(_context().alias("bigram")).agg(
        F.sum("mass").alias("listed")
    )
    back_off_mass = col("count") - coalesce("listed", lit(0))
    return (
        bigrams.join(retained_mass, "bigram", "left")
        .withColumn("left_over", back_off_mass)
        .drop("listed")
    )


def _context() -> Column:
    return shiftleft("first", ID_BITS) + shiftright("key", ID_BITS)
