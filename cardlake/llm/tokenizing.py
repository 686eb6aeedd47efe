"""Distributed tokenization with the Hugging Face ``tokenizers`` library."""

import json
import os
import re
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from cardlake.llm.arrays import (
    EncodedWords,
    compute_block_slices,
    from_list_array,
    sum_rows,
    to_list_array,
)

REMEMBERED_WORDS = 2**21
CALL_BYTES = 2**14
LINE_BYTES = 2**9
SPACING_PROBE = " It's  12\tcafés,\r\n\nisn't it ?\x0b\x0cYes. "
# A "plain" word is Latin, Greek or Cyrillic letters followed by ASCII punctuation. The apostrophe is excluded
# because it appears in contractions.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
MARKS = re.escape(string.punctuation.replace("'", ""))
# These steps map a plain word character by character and split it into a letter piece and a punctuation piece.
PLAIN_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PLAIN_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def build_broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Return an executor-side function that encodes texts as token IDs without adding special tokens.

    Nulls are treated as empty strings. The tokenizer is loaded on the driver and broadcast. If it uses an
    end-of-word suffix and drops whitespace, words can be encoded independently, so each Python worker caches
    token IDs per distinct word, which is many times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_ids, word_ids = (
        _encode(tokenizer, pa.array(texts))
        for texts in ([SPACING_PROBE], SPACING_PROBE.split())
    )
    encode_by_word = (
        config["model"].get("end_of_word_suffix")
        and text_ids.flatten() == word_ids.flatten()
    )
    # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    cache = {
        "tokenizer": tokenizer,
        "words": pa.array([], pa.string()),
        "ids": text_ids[:0],
    }
    broadcast_cache = spark.sparkContext.broadcast(
        cache | {"spellings": _build_char_map(tokenizer, config)}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not encode_by_word:
            return _encode(broadcast_cache.value["tokenizer"], texts.fill_null(""))
        words = EncodedWords(texts)
        return _assemble_token_ids(
            words,
            _encode_with_cache(broadcast_cache.value, words.distinct.cast(pa.string())),
        )

    return encode


def _encode_with_cache(cache: dict, words: pa.Array) -> pa.ListArray:
    if len(cache["words"]) > REMEMBERED_WORDS:
        cache.update(words=cache["words"][:0], ids=cache["ids"][:0])
    word_indices = pc.index_in(cache["words"], value_set=words).fill_null(-1).to_numpy()
    cache_indices = np.full(len(words), -1)
    cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
    uncached_words = words.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cache["words"]) + np.arange(
        len(uncached_words)
    )
    cache.update(
        words=pa.concat_arrays([cache["words"], uncached_words]),
        ids=pa.concat_arrays([cache["ids"], _encode_words(cache, uncached_words)]),
    )
    # Each block replaces both arrays. Release the old copies, which Arrow's allocator would otherwise retain.
    pa.default_memory_pool().release_unused()
    return cache["ids"].take(cache_indices)


def _build_char_map(tokenizer: Tokenizer, config: dict) -> dict[str, str]:
    """Map plain-word letters to their pre-tokenized form, or return an empty dict if the fast path may be unsafe."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        (config.get("normalizer") or {}).get("normalizers") != PLAIN_NORMALIZERS
        or (config.get("pre_tokenizer") or {}).get("pretokenizers")
        != PLAIN_PRE_TOKENIZERS
        or any(
            token.normalized or re.fullmatch(f"[{LETTERS}]*[{MARKS}]*", token.content)
            for token in added_tokens
        )
    ):
        return {}
    return {
        letter: pre_tokenize(letter)[0]
        for letter in LETTERS
        if len(pre_tokenize(f"a{letter}a")) == 1
    }


def _encode_words(cache: dict, words: pa.Array) -> pa.ListArray:
    """Encode words, passing plain ones directly to the model because preprocessing costs far more than merges."""
    tokenizer = cache["tokenizer"]
    char_map = cache["spellings"]
    if not char_map:
        return _encode(tokenizer, words)
    is_plain = pc.match_substring_regex(
        words, f"^[{''.join(char_map)}]*[{MARKS}]*$"
    ).to_numpy(zero_copy_only=False)
    pieces = EncodedWords(
        pc.replace_substring_regex(words.filter(is_plain), f"[{MARKS}]+", r" \0")
    )
    tokenize = tokenizer.model.tokenize
    translation_table = str.maketrans(char_map)
    normalized_pieces = (
        piece.translate(translation_table)
        for piece in pieces.distinct.to_numpy(zero_copy_only=False)
    )
    ids, lengths = [], []
    for tokens in map(tokenize, normalized_pieces):
        ids += [token.id for token in tokens]
        lengths.append(len(tokens))
    plain_ids = _assemble_token_ids(
        pieces, to_list_array(np.array(ids, np.int32), np.array(lengths, int))
    )
    encoded = pa.concat_arrays([_encode(tokenizer, words.filter(~is_plain)), plain_ids])
    return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))


def _assemble_token_ids(
    words: EncodedWords, distinct_ids: pa.ListArray
) -> pa.ListArray:
    ids, tokens_per_word = from_list_array(distinct_ids.take(words.codes))
    return to_list_array(ids, sum_rows(tokens_per_word, words.counts))


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded = [pa.array([], pa.list_(pa.int32()))]
    for block in compute_block_slices(texts, CALL_BYTES):
        strings = texts[block].to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        encoded.append(
            to_list_array(
                np.fromiter(chain.from_iterable(ids), np.int32),
                np.fromiter(map(len, ids), int),
            )
        )
    return pa.concat_arrays(encoded)
