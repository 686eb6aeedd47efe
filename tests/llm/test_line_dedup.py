"""Test patience alignment and the removal of duplicate line blocks across documents."""

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.jobs import line_deduplicated
from cardlake.llm.line_dedup import (
    align_condensed,
    align_patience,
    remove_common_blocks,
)
from cardlake.session import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_dataset_path


def build_text(*lines):
    return "\n".join(
        generate_text(line, 8) if isinstance(line, int) else line for line in lines
    )


def longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths = lengths[:]
        for j, right_line in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_line == right_line
                else max(prev_lengths[j + 1], lengths[j])
            )
    return lengths[-1]


@settings(deadline=None, database=None)
@given(
    st.booleans().flatmap(
        lambda unique: st.tuples(*[st.lists(st.integers(0, 12), unique=unique)] * 2)
    )
)
def test_alignment_is_valid_and_longest_for_unique_lines(sequences):
    left, right = sequences
    matches = align_patience(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert bool(matches) == bool(set(left) & set(right))
    if all(len(set(sequence)) == len(sequence) for sequence in sequences):
        assert len(matches) == longest_common_subsequence(left, right)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(5, 14)))
def test_condensed_alignment_matches_patience_alignment(left, right):
    assert align_condensed(np.array(left, int), np.array(right, int)) == align_patience(
        left, right
    )


def test_unique_lines_anchor_the_alignment():
    assert align_patience([7, 0, 0, 0, 1, 8], [9, 1, 0, 0, 0, 6]) == [(4, 1)]


def test_removes_duplicate_blocks_from_later_documents(spark):
    cases = {
        1: (
            build_text(1, 2, "", 3, 4, 5, "Yes."),
            build_text(1, 2, "", 3, 4, 5, "Yes."),
        ),
        2: (build_text(10, 2, "", 3, 11, 5), build_text(10, 11)),
        3: (build_text(5, 1, 2, 12), build_text(5, 12)),
        4: (build_text(13, "Yes.", 14), build_text(13, "Yes.", 14)),
        5: (build_text(1, 2, "", 3, 4, 5, "Yes.").replace("\n", " \r\n"), ""),
        6: (build_text(4, 15, 10), build_text(15)),
    }
    footer = "All rights reserved by the author."
    cases[100] = (build_text(100, 200, footer),) * 2
    cases |= {
        100 + n: (build_text(100 + n, 200 + n, footer), build_text(100 + n, 200 + n))
        for n in range(1, 30)
    }
    cases |= {
        300 + n: (build_text(20, 21, 22), "" if n else build_text(20, 21, 22))
        for n in range(100)
    }
    result = remove_common_blocks(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    ).collect()
    assert {row.doc_id: row.text for row in result} == {
        doc_id: expected for doc_id, (_, expected) in cases.items()
    }
    assert {row.doc_id: row.removed_lines for row in result}[2] == [1, 2, 3, 5]


@pytest.mark.parametrize("holders", [5, 40])
def test_removes_small_block_regardless_of_document_frequency(spark, holders):
    texts = {n: build_text(generate_text(100 + n, 60), 1, 2) for n in range(holders)}
    result = remove_common_blocks(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.text for row in result} == texts | {
        n: generate_text(100 + n, 60) for n in range(1, holders)
    }


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    menu = build_text("Contact us", "Site map")
    short_text = build_text("Up", "Top")
    earlier = [
        build_text("Up", 1, "Contact us"),
        build_text("Site map", 2, "Top"),
        build_text(menu, 3),
        short_text,
    ]
    result = sorted(
        remove_common_blocks(
            documents(spark, enumerate([*earlier, build_text(4, menu, 5), short_text]))
        ).collect()
    )
    assert [row.text for row in result] == [*earlier, build_text(4, 5), ""]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = EDGE_CASE_ROWS[5][1]
    new_line = generate_text(1, 9)
    later = [
        (950, f"{long_text}\n{new_line}"),
        (950, f"{long_text}\n{new_line}"),
        (950, "other"),
        (None, long_text),
    ]
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + later))
    result = remove_common_blocks(docs)
    expected = [row[:2] for row in EDGE_CASE_ROWS] + [
        (950, new_line),
        (950, new_line),
        *later[2:],
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in result.collect()), key=str
    ) == sorted(expected, key=str)
    assert result.columns == docs.columns and result.first().text_hash == "extra"
    assert remove_common_blocks(docs.limit(0)).isEmpty()


def test_supports_downstream_filter_on_document_with_many_lines(spark):
    lines = [f"line number {i} of a long list" for i in range(100_000)]
    docs = documents(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    assert remove_common_blocks(docs).filter(
        "text LIKE 'line number 1 %'"
    ).first().text == "\n".join(lines[1::2])


@pytest.mark.parametrize("anthology_id", [-1, 10_000])
def test_handles_long_document_overlapping_thousands_of_documents(spark, anthology_id):
    verses = [f"verse number {i} of an anthology" for i in range(20_000)]
    quoting_texts = {
        doc_id: f"remark {doc_id}\n{verse}" for doc_id, verse in enumerate(verses[::10])
    }
    texts = {anthology_id: "\n".join(verses), **quoting_texts}
    if anthology_id < 0:
        expected = texts | {doc_id: f"remark {doc_id}" for doc_id in quoting_texts}
    else:
        expected = texts | {
            anthology_id: "\n".join(verse for i, verse in enumerate(verses) if i % 10)
        }
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result = remove_common_blocks(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.text for row in result} == expected


def test_removes_only_previously_seen_lines_from_supplied_documents(spark):
    result = {
        row.doc_id: row
        for row in line_deduplicated(spark, get_dataset_path("sf0.01")).collect()
    }
    seen_lines, seen_texts = set(), set()
    for doc in sorted(
        spark.read.parquet(f"{get_dataset_path('sf0.01')}/documents.parquet").collect()
    ):
        lines, row = doc.text.split("\n"), result[doc.doc_id]
        assert {lines[line_no].strip() for line_no in row.removed_lines} <= seen_lines
        assert row.text == "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in row.removed_lines
        )
        assert doc.text not in seen_texts or row.text == ""
        seen_lines.update(map(str.strip, lines))
        seen_texts.add(doc.text)
