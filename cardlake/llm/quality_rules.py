"""Unsupervised quality filters: length, repetition, and perplexity bounds under a model trained on the corpus itself.

Text far above its language's perplexity range is noise, and text far below it is formulaic, such as lists and spam.
The full model and the unigram model have separate bounds. The full model also gives low perplexity to good text that
is heavily duplicated, so falling below only its lower bound flags a document but by default does not reject it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cardlake.functions.columns import is_true
from cardlake.llm.arrays import (
    ROLLING_BASE,
    EncodedWords,
    compute_row_indices,
    sum_rows,
    splitmix64,
)
from cardlake.llm.kneser_ney import KneserNeyModel
from cardlake.llm.ngrams import Corpus, TextMetrics
from cardlake.llm.perplexity import (
    compute_tukey_fences,
    get_quartile_fractions,
    score_texts,
    with_language_quantiles,
)

STATISTICS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WORDS = 8


def apply_quality_rules(
    docs: DataFrame | Corpus,
    model: KneserNeyModel,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.5,
    reject_memorized: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the ``text_statistics``, ``base_failed``, ``kept`` and diagnostics for every row.

    A document fails the base rules if it is too short or too repetitive. The remaining documents determine each
    language's bounds, which lie ``iqr_multiplier`` interquartile ranges of log perplexity (at least ``min_margin``
    bits) below the lower quartile and above the upper quartile. They are kept if they fall within these inclusive
    bounds. ``reason`` names the first failed rule. ``memorized`` is true below the full model's lower bound, which
    rejects the document only if ``reject_memorized`` is set.

    A null language forms its own group. Null or empty text has zero counts and no perplexity, and is rejected.
    Duplicate rows are preserved. A ``Corpus`` must have been built with the metrics from ``build_rule_metrics``.
    """
    bits, (lower_bound, upper_bound) = col("bits"), compute_tukey_fences(
        "bits", iqr_multiplier, min_margin
    )
    unigram_bits, (unigram_lower, unigram_upper) = col(
        "unigram_bits"
    ), compute_tukey_fences("unigram_bits", iqr_multiplier, min_margin)
    too_short = col("n_words") < min_words
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    memorized = is_true(bits < lower_bound)
    reason = (
        when(too_short | bits.isNull(), "too_short")
        .when(repetitive, "repetitive")
        .when(
            (unigram_bits < unigram_lower) | (memorized & reject_memorized),
            "low_perplexity",
        )
        .when((unigram_bits > unigram_upper) | (bits > upper_bound), "high_perplexity")
    )
    scored_df = score_texts(docs, model, build_rule_metrics())
    for score_col in ("bits", "unigram_bits"):
        scored_df = with_language_quantiles(
            scored_df,
            score_col,
            ~(too_short | repetitive),
            get_quartile_fractions(score_col),
        )
    return scored_df.select(
        "doc_id",
        "n_words",
        *STATISTICS,
        (too_short | repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        memorized.alias("memorized"),
        "lang",
        F.pow(2, bits).alias("perplexity"),
        F.pow(2, unigram_bits).alias("unigram_perplexity"),
    )


def build_rule_metrics() -> TextMetrics:
    """Build the per-text metrics that the quality rules need in addition to the model scores."""
    return TextMetrics(
        ", ".join(f"{name} long" for name in STATISTICS), text_statistics
    )


def text_statistics(texts: pa.Array, words: EncodedWords) -> dict[str, np.ndarray]:
    """Count, per text, the code points in words, the symbols, the non-blank lines that duplicate an earlier line,
    and the words covered by 8-grams repeated within the text, including their first occurrence.
    """
    return {
        "word_chars": sum_rows(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], words.counts
        ),
        "n_symbols": sum_rows(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()[
                words.codes
            ],
            words.counts,
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_non_blank = pc.match_substring_regex(
        lines.flatten(), r"[^\x20\x09-\x0D]"
    ).to_numpy(zero_copy_only=False)
    line_keys = (
        compute_row_indices(lines.value_lengths().to_numpy()) << 32
        | lines.flatten().dictionary_encode().indices.to_numpy()
    )
    sorted_keys = np.sort(line_keys[is_non_blank])
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    starts, _ = words.windows(REPEAT_WORDS)
    # Salt word hashes with the row index so that windows only match within the same text.
    word_hashes = splitmix64(
        compute_row_indices(words.counts) << 32 | words.codes
    ).view(np.uint64)
    window_hashes = np.zeros_like(word_hashes[REPEAT_WORDS - 1 :])
    for offset in range(REPEAT_WORDS):
        window_hashes *= np.uint64(ROLLING_BASE)
        window_hashes += word_hashes[offset : offset + len(window_hashes)]
    window_hashes = window_hashes[starts]
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeated_starts = starts[
        pc.is_in(window_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WORDS):
        is_repeated[repeated_starts + offset] = True
    return sum_rows(is_repeated, words.counts)
