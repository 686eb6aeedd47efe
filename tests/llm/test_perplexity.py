"""Test the sharded Kneser-Ney model against a reference implementation, and the two quality filters that use it."""

import math
import random
from collections import Counter, defaultdict
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from cardlake.llm import ngrams, perplexity, quality_classifier, shards
from cardlake.llm.jobs import quality_classes, quality_verdicts
from cardlake.llm.kneser_ney import load_model, save_model, train_model
from cardlake.llm.quality_classifier import classify_quality, select_trusted_documents
from cardlake.llm.quality_rules import apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import get_dataset_path, get_physical_plan, settings

CLEAN_ROWS = [
    (seed, generate_text(seed, 150, lang), lang)
    for seed, lang in enumerate(["north", "north", "south"] * 40)
]


class ReferenceKneserNey:
    def __init__(self, texts, min_count):
        word_counts = Counter(word for text in texts for word in split_words(text))
        self.known = {word for word, count in word_counts.items() if count >= min_count}
        self.outside = {
            word: word_counts[word] for word in word_counts.keys() - self.known
        }
        self.min_count = min_count
        trigrams = [
            trigram
            for text in texts
            if split_words(text)
            for trigram in self.trigrams(text)
        ]
        self.raw = Counter(trigrams) + Counter(trigram[1:] for trigram in trigrams)
        self.following, self.discounts, counts = (
            defaultdict(dict),
            {},
            Counter(trigrams),
        )
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            can_estimate = all(n[k] for k in (1, 2, 3, 4))
            estimates = [
                (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if can_estimate
                    else 0
                )
                for k in (1, 2, 3)
            ]
            self.discounts[order] = estimates if min(estimates) > 0 else [0.5, 1.0, 1.5]
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        tokens = [
            "<s>",
            "<s>",
            *(word if word in self.known else "<unk>" for word in split_words(text)),
            "<s>",
            "<s>",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.known) + 2)
        )
        counts = self.following[context]
        discounts = self.discounts[len(context) + 1]
        unpruned = [
            token
            for token in counts
            if not context or self.raw[(*context, token)] >= self.min_count
        ]
        total = sum(counts.values())
        discounted_probs = {
            token: (counts[token] - discounts[min(counts[token], 3) - 1]) / total
            for token in unpruned
        }
        return (
            discounted_probs.get(word, 0)
            + (1 - sum(discounted_probs.values())) * lower_order_prob
        )

    def share_of_class(self, word):
        rare_counts = [
            1,
            *(count for count in self.outside.values() if count < self.min_count),
        ]
        count = self.outside.get(word, 0)
        return (
            count if count >= self.min_count else sum(rare_counts) / len(rare_counts)
        ) / (sum(self.outside.values()) + 1)

    def bits(self, text):
        trigram_bits = [
            -math.log2(self.probability(trigram[:2], trigram[2]))
            for trigram in self.trigrams(text)
        ]
        oov_bits = sum(
            -math.log2(self.share_of_class(word))
            for word in split_words(text)
            if word not in self.known
        )
        return (sum(trigram_bits) + oov_bits) / (len(split_words(text)) + 1)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.mark.parametrize(("min_count", "max_words"), [(1, 2**17), (3, 2**17), (3, 100)])
def test_scores_match_reference_model(
    spark, monkeypatch, tmp_path, min_count, max_words
):
    monkeypatch.setattr(ngrams, "SHARD_TOKENS", 1000)
    training_rows = (
        CLEAN_ROWS
        + CLEAN_ROWS[:12]
        + CLEAN_ROWS[:6]
        + CLEAN_ROWS[:3]
        + EDGE_CASE_ROWS[:5]
    )
    reference = ReferenceKneserNey([row[1] for row in training_rows], min_count)
    assert sum(
        reference.probability(("sk", "ol"), word)
        for word in [*reference.known, "<s>", "<unk>"]
    ) == pytest.approx(1)

    rows = [
        *CLEAN_ROWS[:4],
        *CLEAN_ROWS[50:53],
        (800, generate_text(800, 90)),
        (801, "never seen"),
        (802, "sk"),
        *EDGE_CASE_ROWS[:5],
    ]
    save_model(
        train_model(documents(spark, training_rows), max_words, min_count),
        str(tmp_path),
    )
    model = load_model(spark, str(tmp_path))
    scores = {
        row.doc_id: row.bits
        for row in perplexity.score_texts(documents(spark, rows), model).collect()
    }
    assert scores == pytest.approx(
        {
            row[0]: reference.bits(row[1]) if split_words(row[1]) else None
            for row in rows
        },
        abs=1e-3,
    )
    assert all(row.hashes == sorted(row.hashes) for row in model.shards.collect())


def test_vocabulary_is_bounded_and_handles_ties_consistently(spark):
    word_counts = ngrams.count_words(documents(spark, [(1, "a a a b b c c d")]))
    vocabulary = ngrams.build_vocabulary(word_counts, max_words=2, min_count=1)
    assert (len(vocabulary.ids), vocabulary.unknown_types, vocabulary.tokens) == (
        1,
        3,
        8,
    )


def test_uncached_words_retain_frequencies(spark):
    text = "a " * 20 + "b " * 8 + "c c d"
    model = train_model(documents(spark, [(1, text)]), max_words=1, min_count=2)
    reference = ReferenceKneserNey([text], 2)
    scored = (
        perplexity.score_texts(documents(spark, enumerate("bcde")), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.bits for row in scored] == pytest.approx(
        [reference.bits(word) for word in "bcde"], abs=1e-3
    )
    unigram_probs = [
        reference.probability((), "b"),
        reference.probability((), "c"),
        *[reference.probability((), "<unk>") / 2] * 2,
    ]
    assert [row.unigram_bits for row in scored] == pytest.approx(
        [-math.log2(prob) for prob in unigram_probs], abs=1e-3
    )


def test_uncached_words_retain_contexts(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "SHORT_ID_BITS", 2)
    monkeypatch.setattr(shards, "MAX_WAVES", 2)
    monkeypatch.setattr(shards, "MIN_WAVE_BYTES", 0.5)
    training_texts = ["the red fox the"] * 6 + ["the old owl the"] * 6 + ["the end"]
    texts = ["the red fox the", "the red owl the", "the new end"]
    reference = ReferenceKneserNey(training_texts, 5)
    model = train_model(documents(spark, enumerate(training_texts)), max_words=1)
    bits = [
        row.bits
        for row in sorted(
            perplexity.score_texts(documents(spark, enumerate(texts)), model).collect()
        )
    ]
    assert bits == pytest.approx([reference.bits(text) for text in texts], abs=1e-3)
    assert bits[0] + 0.5 < bits[1]


def test_quality_rules_on_low_quality_and_edge_case_rows(spark):
    # Synthetic low-quality text.
    noise, predictable_text = " ".join(f"q{n * n}#" for n in range(60)), generate_text(
        701, 200
    ).replace(" ", " sk ")
    low_quality_rows = [
        (700, noise),
        (701, predictable_text),
        (702, "\n".join([generate_text(702, 10), "", " "] * 4)),
    ]
    rows = [
        *CLEAN_ROWS,
        *low_quality_rows,
        *((750 + n, generate_text(750, 150)) for n in range(9)),
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    result = apply_quality_rules(docs, train_model(docs)).collect()
    assert Counter(tuple(row)[:7] for row in result) == Counter(
        (row[0], *reference_statistics(row[1])) for row in rows
    )
    too_short = dict.fromkeys(range(901, 906), "too_short")
    expected = {
        700: "high_perplexity",
        701: "low_perplexity",
        702: "repetitive",
        **too_short,
    }
    assert {row.doc_id: row.reason for row in result if not row.kept} == expected
    assert {row.doc_id for row in result if row.memorized and row.kept} == set(
        range(750, 759)
    )


def test_perplexity_thresholds_are_per_language(spark, monkeypatch):
    unseen_lang_rows = [
        (600 + n, generate_text(n, 150, "east"), "east") for n in range(12)
    ]
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                *CLEAN_ROWS,
                *unseen_lang_rows,
                (700, generate_text(1, 150, "east"), "north"),
                *EDGE_CASE_ROWS,
            ],
        )
    )
    label_rows = [(doc_id, 1, 0) for doc_id in [*range(89), 0, None]] + [
        (89, 1, None),
        (600, 1, 1),
        (601, None, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    trusted = select_trusted_documents(docs, labels)
    monkeypatch.setattr(quality_classifier, "MAX_BROADCAST_IDS", 0)
    assert trusted.count() == 90 and sorted(
        select_trusted_documents(docs, labels).collect()
    ) == sorted(trusted.collect())
    result = classify_quality(docs, train_model(trusted, min_count=1)).collect()
    assert len(result) == docs.count()
    assert {
        row.doc_id for row in result if row.perplexity is None and row.bucket is None
    } == {901, 902, 903}
    assert not any(row.kept for row in result if row.perplexity is None)
    assert {(row.kept, row.bucket) for row in result if row.lang == "east"} == {
        (True, "head")
    }
    assert [row.bucket for row in result if row.doc_id == 700] == ["tail"]


def test_rejects_repetitive_low_perplexity_text(spark):
    # Synthetic repetitive text.
    repeated_word = "sk " * 80
    repeated_phrase = " ".join([generate_text(0, 10)] * 12)
    rows = [
        *CLEAN_ROWS,
        (700, repeated_word),
        (701, repeated_phrase),
        (702, f"{generate_text(0, 100)} {generate_text(0, 30)}"),
        *EDGE_CASE_ROWS,
    ]
    result = classify_quality(
        documents(spark, rows), train_model(documents(spark, CLEAN_ROWS))
    ).collect()

    def distinct_trigram_ratio(words):
        trigrams = list(zip(words, words[1:], words[2:]))
        return len(set(trigrams)) / len(trigrams) if trigrams else 1

    assert {row.doc_id: row.variety for row in result} == {
        row[0]: distinct_trigram_ratio(split_words(row[1])) for row in rows
    }
    low_perplexity_rows = [
        row for row in result if row.perplexity and row.perplexity <= row.max_perplexity
    ]
    assert {row.doc_id for row in low_perplexity_rows if not row.kept} == {700, 701}


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = train_model(empty_df)
    assert (
        apply_quality_rules(empty_df, model).isEmpty()
        and classify_quality(empty_df, model).isEmpty()
    )
    assert all(
        row.kept
        for row in classify_quality(documents(spark, CLEAN_ROWS[:5]), model).collect()
    )


@pytest.mark.parametrize(
    ("job", "junk_caught"), [(quality_classes, 0.9), (quality_verdicts, 0.9)]
)
def test_filters_meet_recall_targets_on_labeled_data(spark, job, junk_caught):
    labels = spark.read.parquet(f"{get_dataset_path('sf0.1')}/labels.parquet")
    rows = (
        job(spark, get_dataset_path("sf0.1"))
        .filter("n_words >= 20")
        .join(labels, "doc_id")
        .collect()
    )
    good_kept, junk_kept = (
        [row.kept for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert sum(good_kept) >= 0.93 * len(good_kept)
    assert junk_kept.count(False) >= junk_caught * len(junk_kept)


def test_lookups_shuffle_only_requests_and_responses(spark, monkeypatch):
    docs = documents(spark, CLEAN_ROWS[:6])
    plans = []
    map_answers = shards.map_answers
    tables_before = spark.sql("SHOW TABLES").collect()

    def spy_map_answers(*args):
        result_df = map_answers(*args)
        plans.append(get_physical_plan(result_df))
        return result_df

    monkeypatch.setattr(shards, "map_answers", spy_map_answers)
    blocks = ngrams.encode_words(
        docs,
        ngrams.build_vocabulary(ngrams.count_words(docs), max_words=1, min_count=1),
    )
    rows = [
        row
        for block in blocks.collect()
        for row in shards.deserialize(block.payload).to_pylist()
    ]
    assert {row["doc_id"]: len(set(row["ids"])) for row in rows} == {
        doc_id: len(set(split_words(text))) for doc_id, text, _ in CLEAN_ROWS[:6]
    }
    assert [(plan.count("Exchange"), "Bucketed: true" in plan) for plan in plans] == [
        (2, True)
    ]
    assert spark.sql("SHOW TABLES").collect() == tables_before


def test_lookup_requests_use_under_three_bytes_per_word(spark, monkeypatch):
    # Synthetic words drawn from a Zipf distribution to mimic natural language.
    ranks = range(1, 20_001)
    words = random.Random(0).choices(
        [f"w{rank}" for rank in ranks], [1 / rank for rank in ranks], k=100_000
    )
    docs = documents(spark, [(1, " ".join(words))])
    payload_sizes = []

    def spy_map_answers(blocks, requests, *args):
        payload_sizes.extend(len(row.payload) for row in requests.collect())
        return shards.map_answers(blocks, requests, *args)

    monkeypatch.setattr(perplexity, "map_answers", spy_map_answers)
    assert perplexity.score_texts(
        docs, train_model(docs, min_count=1)
    ).first().n_words == len(words)
    assert 0 < sum(payload_sizes) < 3 * len(words)


def test_shuffle_partitions_are_divided_across_waves(spark, monkeypatch):
    docs = documents(spark, CLEAN_ROWS[:6])
    bucket_counts = []
    materialize = shards.materialize
    cores = spark.sparkContext.defaultParallelism
    reference = ReferenceKneserNey([row[1] for row in CLEAN_ROWS[:6]], 5)

    def spy_materialize(blocks, **kwargs):
        bucket_counts.append(kwargs["buckets"][0])
        return materialize(blocks, **kwargs)

    monkeypatch.setattr(shards, "MAX_WAVES", 2)
    monkeypatch.setattr(shards, "MIN_WAVE_BYTES", 0.5)
    monkeypatch.setattr(shards, "materialize", spy_materialize)
    with settings(spark, {"spark.sql.shuffle.partitions": str(2 * cores)}):
        scored = sorted(perplexity.score_texts(docs, train_model(docs)).collect())
    assert [row.bits for row in scored] == pytest.approx(
        [reference.bits(row[1]) for row in CLEAN_ROWS[:6]], abs=1e-3
    )
    assert bucket_counts == [cores] * 4


def test_quality_rules_encode_each_text_once_for_training_and_scoring(
    spark, monkeypatch, tmp_path
):
    docs = documents(spark, [*CLEAN_ROWS[:30], *EDGE_CASE_ROWS])
    encoded_counts = []
    store_blocks = shards.store_blocks
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter(apply_quality_rules(docs, train_model(docs)).collect())

    def spy_store_blocks(*args):
        blocks = store_blocks(*args)
        encoded_counts.extend(
            len(shards.deserialize(block.payload)) for block in blocks.collect()
        )
        return blocks

    monkeypatch.setattr(shards, "store_blocks", spy_store_blocks)
    assert Counter(quality_verdicts(spark, str(tmp_path)).collect()) == expected
    assert sum(encoded_counts) == docs.count()


def test_corpus_scores_are_independent_of_cached_encoding(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_WAVES", 2)
    monkeypatch.setattr(shards, "MIN_WAVE_BYTES", 0.5)
    corpus = ngrams.Corpus(documents(spark, CLEAN_ROWS[:6]))
    texts = [row[1] for row in CLEAN_ROWS[:6]]
    model = train_model(corpus, max_words=1)
    reference = ReferenceKneserNey(texts, 5)
    scored = sorted(perplexity.score_texts(corpus, model).collect())
    assert [row.bits for row in scored] == pytest.approx(
        [reference.bits(text) for text in texts], abs=1e-3
    )
    corpus.keep_blocks(
        ngrams.build_vocabulary(ngrams.count_words(corpus.docs), 2**17, min_count=1)
    )
    assert sorted(perplexity.score_texts(corpus, model).collect()) == scored
    with pytest.raises(ValueError, match="other measures"):
        apply_quality_rules(corpus, model)


def test_partial_word_counts_are_packed_by_shard(spark):
    docs = documents(spark, [(1, " ".join(f"w{i}" for i in range(2000)))])
    vocabulary = ngrams.build_vocabulary(
        ngrams.count_words(docs), max_words=2**17, min_count=1
    )
    counts_df = reduce(
        DataFrame.union, ngrams.count_ngrams(docs, vocabulary, min_count=1)
    )
    rows = counts_df.collect()
    assert (
        0
        < sum(row.kind == ngrams.CountKind.WORD for row in rows)
        <= vocabulary.shard_count**2
    )
    bigrams = [
        divmod(row.key, 2**ngrams.ID_BITS)
        for row in rows
        if row.kind == ngrams.CountKind.BIGRAM
    ]
    prefix_counts, suffix_counts = map(Counter, zip(*bigrams))
    totals = (
        ngrams.aggregate_word_counts(counts_df, vocabulary)
        .select("key", "count", "continued")
        .collect()
    )
    assert sorted(totals) == [
        (word, prefix_counts[word], suffix_counts[word])
        for word in sorted(prefix_counts | suffix_counts)
    ]
