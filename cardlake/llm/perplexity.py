"""Score texts with a sharded n-gram model and compare the scores within each language.

The model is never broadcast and the texts are never shuffled. Each text block is encoded as word ids, its distinct
trigrams are looked up in the shards, and the responses are summed per text. The response for a trigram also covers its
last bigram and its middle word, so these need no separate requests.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, percentile, struct

from cardlake.llm.arrays import (
    find_distinct_rows,
    from_list_array,
    compute_row_indices,
    sum_rows,
)
from cardlake.llm.kneser_ney import UNITS_PER_BIT, KneserNeyModel
from cardlake.llm.ngrams import (
    BACK_OFF_KEYS,
    BOUNDARY,
    WORD_KEYS,
    Corpus,
    TextMetrics,
    ShardRouter,
    build_bigram_keys,
    is_common_bigram,
    build_trigram_keys,
    extract_trigrams,
)
from cardlake.llm.shards import (
    MESSAGES,
    WeightFunction,
    deserialize,
    split_into_halves,
    decode_delta_keys,
    map_answers,
    build_messages,
    pack_rows,
)
from cardlake.operators.joins import lookup_join
from cardlake.sources.scratch import delete_materialized, materialize

SCORES = "n_words long, bits double, unigram_bits double"
QUANTILE_DECIMALS = 3


def score_texts(
    docs: DataFrame | Corpus, model: KneserNeyModel, metrics: TextMetrics | None = None
) -> DataFrame:
    """Return ``doc_id``, ``lang``, any metrics, ``n_words``, ``bits`` and ``unigram_bits`` for every row.

    ``bits`` is the log2 per-word perplexity, counting the end of the text as one extra word. ``unigram_bits`` is the
    log2 perplexity of the words under the model's unigram distribution. Both are null for a text without words.
    A ``Corpus`` must have been created with the same metrics.
    """
    corpus = docs if isinstance(docs, Corpus) else Corpus(docs, metrics)
    if corpus.measures != metrics:
        raise ValueError("the corpus was made with other measures than those asked for")
    schema = ", ".join(
        ["doc_id long, lang string", *([metrics.schema] if metrics else []), SCORES]
    )
    scored_parts = []
    for blocks in corpus.take_blocks(model.vocabulary):
        # Trigram lookup messages take more than twice the space of their source blocks.
        for block_subset in (
            split_into_halves(blocks) if len(corpus.waves) > 1 else [blocks]
        ):
            scored_parts.append(materialize(_score_blocks(block_subset, model, schema)))
        delete_materialized(blocks)
    return reduce(DataFrame.union, scored_parts)


def with_language_quantiles(
    scored_docs: DataFrame,
    score_column: str,
    condition: Column,
    fractions: dict[str, float],
) -> DataFrame:
    """Add the named score quantiles per ``lang``, computed over the rows matching ``condition``; null if none match.

    A null language forms its own group. Quantiles come from an unsampled histogram with a resolution of 0.001 bits.
    """
    keyed_docs = scored_docs.withColumn("language", struct("lang"))
    histogram = (
        keyed_docs.filter(condition)
        .groupBy("language", F.round(score_column, QUANTILE_DECIMALS).alias("bits"))
        .count()
    )
    quantiles = (
        percentile("bits", fraction, col("count")).alias(name)
        for name, fraction in fractions.items()
    )
    language_quantiles = materialize(histogram.groupBy("language").agg(*quantiles))
    return lookup_join(keyed_docs, language_quantiles, ["language"], "left").drop(
        "language"
    )


def get_quartile_fractions(score_column: str) -> dict[str, float]:
    """Return the quartile column names and fractions required by ``compute_tukey_fences``."""
    return {
        f"{score_column}_lower_quartile": 0.25,
        f"{score_column}_upper_quartile": 0.75,
    }


def compute_tukey_fences(
    score_column: str, iqr_multiplier: float, min_margin: float
) -> tuple[Column, Column]:
    """Return Tukey's fences: ``iqr_multiplier`` IQRs outside a score's quartiles, and at least ``min_margin`` bits.

    Unlike a fixed quantile, they reject nothing in a language that has no outliers.
    """
    lower, upper = map(col, get_quartile_fractions(score_column))
    margin = greatest(iqr_multiplier * (upper - lower), lit(min_margin))
    return lower - margin, upper + margin


def _score_blocks(blocks: DataFrame, model: KneserNeyModel, schema: str) -> DataFrame:
    router = ShardRouter(model.shard_count, model.vocabulary.cached_ids)
    common_weights = model.common_weights
    # Append a zero entry for all uncached words, whose weights come from the shards.
    word_weights, back_offs = np.pad(
        [model.word_weights, model.word_back_offs], [(0, 0), (0, 1)]
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, payload in (
            row for batch in batches for row in zip(batch["block"], batch["payload"])
        ):
            trigrams, _ = extract_trigrams(
                *from_list_array(deserialize(payload.as_py())["ids"].combine_chunks())
            )
            shard_ids, *trigrams = find_distinct_rows(router(*trigrams), *trigrams)[0]
            packets = pack_rows(shard_ids, trigrams)
            yield build_messages(
                block_id.as_py(), list(packets), list(packets.values())
            )

    def handle_request(
        request: np.ndarray, get_weights: WeightFunction
    ) -> list[np.ndarray]:
        second_ids, third_ids, first_ids = decode_delta_keys(request)
        total_weights = get_weights(
            build_trigram_keys(second_ids, third_ids, first_ids)
        ) + get_weights(~build_bigram_keys(second_ids, third_ids))
        unigram_weights = np.zeros_like(total_weights)
        uncached = slice(np.searchsorted(second_ids, router.cached_ids), None)
        unigram_weights[uncached] = get_weights(second_ids[uncached] + WORD_KEYS)
        total_weights[uncached] += unigram_weights[uncached] + get_weights(
            second_ids[uncached] + BACK_OFF_KEYS
        )
        return [total_weights, unigram_weights]

    def aggregate_scores(_: int, rows: pa.Table, responses: np.ndarray) -> pa.Table:
        ids, word_counts = from_list_array(rows["ids"].combine_chunks())
        trigrams, trigrams_per_text = extract_trigrams(ids, word_counts)
        (_, second_ids, third_ids, _), order, starts = find_distinct_rows(
            router(*trigrams), *trigrams
        )
        total_weights, unigram_weights = responses.reshape(2, -1)
        if len(total_weights) != len(starts):
            raise RuntimeError(
                f"the shards answered {len(total_weights)} of {len(starts)} keys"
            )
        common_indices = np.flatnonzero(is_common_bigram(second_ids, third_ids))
        inverse = np.empty_like(order)
        total_weights[common_indices] += common_weights[
            second_ids[common_indices], third_ids[common_indices]
        ]
        total_weights += (word_weights + back_offs).take(second_ids, mode="clip")
        unigram_weights += word_weights.take(second_ids, mode="clip") * (
            second_ids != BOUNDARY
        )
        inverse[order] = compute_row_indices(np.diff(starts, append=len(order)))
        means = sum_rows(total_weights[inverse], trigrams_per_text) / (
            word_counts + 1
        ), sum_rows(unigram_weights[inverse], trigrams_per_text) / word_counts.clip(
            min=1
        )
        bits, unigram_bits = (
            pa.array(-mean / UNITS_PER_BIT, mask=word_counts == 0) for mean in means
        )
        scored_rows = rows.drop_columns("ids").append_column(
            "n_words", [word_counts.astype(np.int64)]
        )
        return scored_rows.append_column("bits", bits).append_column(
            "unigram_bits", unigram_bits
        )

    return map_answers(
        blocks,
        blocks.mapInArrow(build_requests, MESSAGES),
        model.shards,
        handle_request,
        aggregate_scores,
        schema,
    )
