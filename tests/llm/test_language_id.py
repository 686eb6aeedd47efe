"""Test cross-parsing against a brute-force substring search, and language ID accuracy on held-out documents."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm import language_id
from cardlake.llm.jobs import document_languages
from cardlake.llm.language_id import (
    CHUNK_BYTES,
    fit_languages,
    filter_by_language_score,
    with_language,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_dataset_path

LABELLED_ROWS = [
    (seed, generate_text(seed, 80, lang), lang)
    for seed, lang in enumerate([*SYLLABLES] * 8)
]


def count_phrases_brute_force(text, sample):
    count = 0
    for start in range(0, len(text), CHUNK_BYTES):
        remaining = text[start : start + CHUNK_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in sample:
                length += 1
            remaining, count = remaining[length:], count + 1
    return count


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), max_size=4),
    st.integers(1, 70),
)
def test_phrase_counts_match_brute_force(sample, texts, repeats):
    texts = [text.encode() * repeats for text in texts]
    actual = language_id.TextChunks(texts).phrases(
        language_id.build_suffix_automaton(sample.encode())
    )
    assert actual.tolist() == [
        count_phrases_brute_force(text, sample.encode()) for text in texts
    ]


def test_held_out_accuracy(spark):
    sf_dir = get_dataset_path("sf0.01")
    joined_df = document_languages(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id"
    )
    held_out = (
        joined_df.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert 250 < len(held_out) < 420 and all(0 < row.score <= 1 for row in held_out)
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)


def test_handles_edge_case_rows_and_scores_full_text(spark):
    mixed_language_row = (
        910,
        generate_text(1, 500, "south") + " " + generate_text(2, 3000, "east"),
        None,
    )
    docs = add_conflicting_columns(
        documents(spark, [*LABELLED_ROWS, *EDGE_CASE_ROWS, mixed_language_row])
    )
    model = fit_languages(docs)
    rows = with_language(docs, model).collect()[len(LABELLED_ROWS) :]
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0.0)] * 4
    assert [row.lang_pred for row in rows[5:]] == ["north"] * 4 + ["east"]
    lang_by_doc_id = {
        row.doc_id: row.lang for row in filter_by_language_score(docs, model).collect()
    }
    assert lang_by_doc_id[910] == "east" and lang_by_doc_id.keys().isdisjoint(
        {901, 902, 903, 904}
    )


def test_model_is_bounded_and_ignores_duplicates_and_row_order(spark):
    model = fit_languages(documents(spark, LABELLED_ROWS), sample_bytes=1000)
    assert model == fit_languages(
        documents(spark, LABELLED_ROWS[::-1] + LABELLED_ROWS[:1] * 50),
        sample_bytes=1000,
    )
    assert {len(sample) for sample in model.samples.values()} == {1000}
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(documents(spark, LABELLED_ROWS), max_languages=2)


def test_handles_ties_and_empty_input(spark):
    tied_docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    assert (
        with_language(tied_docs, fit_languages(tied_docs))
        .select("lang_pred", "score")
        .collect()
        == [("a", 0.5)] * 2
    )
    empty_model = fit_languages(tied_docs.limit(0))
    assert (
        with_language(tied_docs, empty_model).select("lang_pred", "score").collect()
        == [("und", 0.0)] * 2
    )
    assert with_language(tied_docs.limit(0), empty_model).isEmpty()
