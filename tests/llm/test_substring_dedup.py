"""Test paragraph and passage deduplication against brute-force pairwise comparison."""

import random
from itertools import combinations

from cardlake.llm import paragraph_dedup
from cardlake.llm.jobs import substring_deduplicated
from cardlake.llm.paragraph_dedup import remove_repeated_paragraphs, tune_bands
from cardlake.llm.substring_dedup import remove_repeated_passages, remove_repeated_text
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import get_dataset_path


def get_word_ngrams(text, n):
    words = split_words(text)
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def test_lsh_bands_meet_target_recall():
    for similarity in (0.3, 0.8, 0.95):
        bands, rows = tune_bands(similarity, 0.999)
        assert (
            1 - (1 - similarity**rows) ** bands >= 0.999
            and bands * rows <= paragraph_dedup.MAX_HASHES
        )


def test_paragraph_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(paragraph_dedup, "CHUNK_ROWS", 12)
    rng = random.Random(0)

    def generate_variant():
        words = generate_text(
            rng.choice([1, 1, 1, 2, 3, rng.randrange(10_000)]), 70
        ).split()
        for _ in range(rng.randint(1, 3)):
            words[rng.choice([0, 3, 20, 21, 40, 66, 69])] = rng.choice(["x", "y", "z"])
        return " ".join(words)

    rows = [
        (
            doc_id,
            "\n".join(
                [generate_variant(), "A short line that stays.", generate_variant()]
            ),
        )
        for doc_id in range(120)
    ]
    shingles = {
        (doc_id, n): set(get_word_ngrams(text.split("\n")[n], 5))
        for doc_id, text in rows
        for n in (0, 2)
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    ]
    expected = {
        node
        for node, root in find_connected_components(shingles, edges).items()
        if node != root
    }
    result = remove_repeated_paragraphs(documents(spark, rows)).collect()
    assert {
        (row.doc_id, line) for row in result for line in row.removed_paragraphs
    } == expected
    assert all(
        len(row.text.split("\n")) == 3 - len(row.removed_paragraphs) for row in result
    )


def test_removes_duplicate_passages_at_exact_offsets(spark):
    passage = generate_text(1, 80)
    min_length_passage = generate_text(2, 50)
    too_short = generate_text(3, 49)
    cases = {
        1: (f"a {passage} b {min_length_passage} c {too_short}",) * 2,
        2: (f"\U0001f600 d {passage} e", "\U0001f600 d e"),
        3: ("f\n" + min_length_passage.replace(" ", "\n\t") + f" g {passage}", "f\ng "),
        4: (f"h {too_short} i",) * 2,
        5: (f"{generate_text(5, 60)} j {generate_text(5, 60)}",) * 2,
    }
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    result = sorted(remove_repeated_passages(docs).collect())
    assert [row.text for row in result] == [expected for _, expected in cases.values()]
    assert result[1].removed_passages == [(4, 5 + len(passage))]


def test_fully_removes_duplicate_passage_with_mixed_line_lengths(spark):
    passage = "\n".join(
        [
            generate_text(1, 12),
            generate_text(2, 25),
            "",
            generate_text(3, 9),
            generate_text(4, 22),
        ]
    )
    short_lines = [generate_text(10 + n, 15) for n in range(4)]
    cases = {
        1: (passage, passage),
        2: (passage, ""),
        3: (f"a {passage}\nb", "a \nb"),
        4: (f"c\n{generate_text(2, 25)}\nd", "c\nd"),
        5: ("\n".join(short_lines),) * 2,
        6: (
            "e "
            + "\n".join([*short_lines[:2], generate_text(4, 22), *short_lines[2:]])
            + " f",
            "e f",
        ),
    }
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    result = sorted(remove_repeated_text(docs).collect())
    assert [row.text for row in result] == [expected for _, expected in cases.values()]
    assert (result[2].removed_paragraphs, result[2].removed_passages) == (
        [1, 4],
        [(2, 2 + len(passage))],
    )


def test_edge_case_rows_and_empty_table(spark):
    long_text = EDGE_CASE_ROWS[5][1]
    extra_rows = [
        (950, f"{long_text}\nown"),
        (950, f"{long_text}\nown"),
        (950, "other"),
        (None, long_text),
    ]
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    result = remove_repeated_text(docs).collect()
    expected = [row[:2] for row in EDGE_CASE_ROWS] + [
        (950, "own"),
        (950, "own"),
        *extra_rows[2:],
    ]
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        expected, key=str
    )
    assert {(row.words, row.cut, row["odd.name"]) for row in result} == {("extra",) * 3}
    assert remove_repeated_text(docs.limit(0)).isEmpty()


def test_deduplicated_dataset_has_no_passages_shared_across_documents(spark):
    seen = set()
    for row in substring_deduplicated(spark, get_dataset_path("sf0.01")).collect():
        ngram_hashes = set(map(hash, get_word_ngrams(row.text, 50)))
        assert seen.isdisjoint(ngram_hashes)
        assert (row.n_removed_chars > 0) == (
            row.n_removed_paragraphs + row.n_removed_passages > 0
        )
        seen |= ngram_hashes
