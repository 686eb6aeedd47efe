"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample, using a suffix automaton of the
sample that takes one step per byte. Encoding a phrase costs about log2(sample size) bits, so the phrase count times
that cost, per byte, estimates the cross entropy. The language with the lowest cross entropy is predicted.
"""

from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from cardlake.llm.arrays import (
    BLOCK_BYTES,
    compute_block_slices,
    concat_ranges,
    compute_row_indices,
    compute_row_offsets,
)

UNDETERMINED = "und"
EXCERPT_BYTES = 250
# Parsing is vectorized across chunks of this length. Each chunk starts a new phrase.
CHUNK_BYTES = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier that holds a normalized text sample for each language."""

    samples: dict[str, bytes]

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``. See ``with_language`` for details."""
        languages = np.array([*sorted(self.samples), UNDETERMINED], object)
        samples = [self.samples[language] for language in languages[:-1]]
        bits_per_phrase = np.log2([len(sample) + 256 for sample in samples])
        automata = spark.sparkContext.broadcast(
            [build_suffix_automaton(sample) for sample in samples]
        )

        @arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            lang_indices = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            for block in (
                compute_block_slices(texts, 2 * BLOCK_BYTES) if automata.value else ()
            ):
                rows = block.start + np.flatnonzero(
                    pc.match_substring_regex(texts[block], r"\pL").fill_null(False)
                )
                chunks = TextChunks(_normalize_texts(texts.take(rows)))
                bits = (
                    np.column_stack(
                        [chunks.phrases(automaton) for automaton in automata.value]
                    )
                    * bits_per_phrase
                )
                # Phrases are not independent evidence, so divide the margin by the square root of the text length.
                margins = (bits - bits.min(axis=1, keepdims=True)) / np.sqrt(
                    chunks.text_lengths
                )[:, None]
                lang_indices[rows], scores[rows] = bits.argmin(axis=1), 1 / np.exp2(
                    -margins
                ).sum(axis=1)
            columns = [pa.array(languages[lang_indices], pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return identify_language(text)


def fit_languages(
    labelled_docs: DataFrame,
    sample_docs: int = 128,
    sample_bytes: int = 32_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Each language's sample has at most ``sample_bytes``, taken evenly from up to ``sample_docs`` distinct texts selected
    by hash, so duplicates and row order do not affect it. Raises ``ValueError`` for more than ``max_languages`` labels.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    text_hash = xxhash64("text")
    sampled_texts = valid_docs.groupBy(
        "lang", pmod(text_hash, lit(sample_docs)).alias("slot")
    ).agg(min_by(substring("text", 1, sample_bytes), text_hash).alias("text"))

    def interleave_excerpts(group: pa.Table) -> pa.Table:
        normalized = _normalize_texts(group.sort_by("slot")["text"].combine_chunks())
        excerpts = (
            [text[i : i + EXCERPT_BYTES] for i in range(0, len(text), EXCERPT_BYTES)]
            for text in normalized
        )
        sample = b"".join(chain.from_iterable(zip_longest(*excerpts, fillvalue=b"")))
        return pa.table({"lang": group["lang"][:1], "sample": [sample[:sample_bytes]]})

    samples = sampled_texts.groupBy("lang").applyInArrow(
        interleave_excerpts, "lang string, sample binary"
    )
    rows = samples.orderBy("lang").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"the labelled texts name more than {max_languages} languages")
    return LanguageModel({row["lang"]: bytes(row["sample"]) for row in rows})


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the full ``text``, and its confidence ``score`` from 0 to 1.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Each row is scored independently, including duplicates.
    """
    prediction = model.predict(docs.sparkSession, col("text"))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language is identified with at least ``min_score``, and set ``lang`` to that language."""
    prediction = model.predict(docs.sparkSession, col("text"))
    meets_threshold = (prediction["score"] > 0) & (prediction["score"] >= min_score)
    # Drop rows with explode: a filter would be pushed below the projection, so every text would be parsed twice.
    return docs.withColumn(
        "lang", explode(when(meets_threshold, array(prediction["lang_pred"])))
    )


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the (state, byte, next state) transitions that match the sample's substrings, starting from state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, row in enumerate(transitions)
            for edge in row.items()
        ],
        np.int32,
    )


class TextChunks:
    """Texts split into chunks, laid out so that one vectorized operation parses the next byte of every chunk."""

    def __init__(self, texts: list[bytes]):
        self.text_lengths = np.array([len(text) for text in texts], np.int64)
        chunk_counts = -(-self.text_lengths // CHUNK_BYTES)
        text_indices = compute_row_indices(chunk_counts)
        offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * CHUNK_BYTES
        lengths = np.minimum(self.text_lengths[text_indices] - offsets, CHUNK_BYTES)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = (compute_row_offsets(self.text_lengths)[text_indices] + offsets)[
            longest_first
        ]
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        data = np.frombuffer(b"".join(texts), np.uint8)
        self._owners = text_indices[longest_first]
        self._steps = [
            data[starts[:count] + step] for step, count in enumerate(active_counts)
        ]

    def phrases(self, automaton: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each text. A byte missing from the sample counts as its own phrase."""
        table, symbols, restart_bound = _build_transition_table(automaton)
        states, phrase_counts = np.zeros((2, len(self._owners)), np.int32)
        for step_bytes in self._steps:
            states = table.take(states[: len(step_bytes)] + symbols.take(step_bytes))
            phrase_counts[: len(step_bytes)] += states < restart_bound
        return np.bincount(self._owners, phrase_counts, len(self.text_lengths))


def _build_transition_table(
    automaton: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a flat table of row offsets, each byte's column index, and the offset below which states start a phrase.

    The first rows are restart states: copies of the states reached after one symbol. Every missing transition leads
    to one of them.
    """
    sources, labels, targets = automaton.T
    alphabet = labels[sources == 0]
    width = len(alphabet) + 1
    symbols = np.zeros(256, np.int32)
    symbols[alphabet] = np.arange(1, width)
    table = np.tile(np.arange(width, dtype=np.int32), (width + targets.max() + 1, 1))
    table[width + sources, symbols[labels]] = width + targets
    table[1:width] = table[table[width, 1:]]
    return table.ravel() * width, symbols, width * width


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts, replace each run of non-letters with a single space, and return them as UTF-8 bytes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    return normalized.cast(pa.large_binary()).to_pylist()
