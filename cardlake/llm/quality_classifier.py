"""Classify document quality by perplexity under a language model trained on trusted text.

Perplexity is averaged over trigrams, so a page that repeats a few common ones scores like normal prose. It is
therefore only reliable for texts whose trigrams are mostly distinct.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from cardlake.functions.columns import is_true
from cardlake.llm.arrays import (
    EncodedWords,
    compute_row_indices,
    find_run_starts,
    splitmix64,
)
from cardlake.llm.kneser_ney import KneserNeyModel
from cardlake.llm.perplexity import (
    QUANTILE_DECIMALS,
    TextMetrics,
    compute_tukey_fences,
    get_quartile_fractions,
    score_texts,
    with_language_quantiles,
)
from cardlake.sources.scratch import materialize

# About 100 MB as a hash table. Up to this limit, the trusted ids are broadcast to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of the documents with a label that has ``quality`` 1 and is not flagged toxic."""
    texts = docs.select("doc_id", "text")
    trusted_ids = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        return texts.join(broadcast(trusted_ids), "doc_id", "left_semi")
    # Training reads the texts twice, so materialize the join to shuffle the corpus only once.
    return materialize(texts.join(trusted_ids, "doc_id", "left_semi"))


def classify_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.5,
    min_variety: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``bucket``, ``kept`` and supporting metrics per row.

    ``bucket`` is the document's perplexity tercile within its language: head, middle or tail, with ties going to the
    better one. A document is kept unless its log perplexity exceeds the language's upper quartile by more than both
    ``iqr_multiplier`` IQRs and ``min_margin`` bits, or its ``trigram_variety`` is below ``min_variety``.

    A null language forms its own group. A text that is null or has no words has no perplexity or bucket and is not
    kept. Duplicate rows are preserved. A model trained on an empty corpus treats all words as equally likely.
    """
    quantiles = {
        "head_end": 1 / 3,
        "middle_end": 2 / 3,
        **get_quartile_fractions("bits"),
    }
    bits, (_, upper_fence) = col("bits"), compute_tukey_fences(
        "bits", iqr_multiplier, min_margin
    )
    rounded_bits = F.round(bits, QUANTILE_DECIMALS)
    bucket = when(rounded_bits <= col("head_end"), "head").when(
        rounded_bits <= col("middle_end"), "middle"
    )
    scored_docs = score_texts(
        docs, model, TextMetrics("variety double", trigram_variety)
    )
    return with_language_quantiles(
        scored_docs, "bits", bits.isNotNull(), quantiles
    ).select(
        "doc_id",
        "lang",
        "n_words",
        F.pow(2, bits).alias("perplexity"),
        bucket.when(bits.isNotNull(), "tail").alias("bucket"),
        F.pow(2, upper_fence).alias("max_perplexity"),
        "variety",
        is_true((bits <= upper_fence) & (col("variety") >= min_variety)).alias("kept"),
    )


def trigram_variety(texts: pa.Array, words: EncodedWords) -> dict[str, np.ndarray]:
    """Return the ratio of distinct to total trigrams per text, or 1 for a text with fewer than three words."""
    starts, trigrams_per_text = words.windows(3)
    keys = text_indices = compute_row_indices(trigrams_per_text)
    for offset in range(3):
        keys = splitmix64(keys) + words.codes[starts + offset]
    order = np.argsort(keys)
    distinct_counts = np.bincount(
        text_indices[order[find_run_starts(keys[order])]], minlength=len(texts)
    )
    return {"variety": distinct_counts.clip(min=1) / trigrams_per_text.clip(min=1)}
