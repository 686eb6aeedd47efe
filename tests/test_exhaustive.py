"""Test string handling exhaustively over a small alphabet against pure-Python reference implementations."""

import csv
from itertools import product

from pyspark.sql.functions import col, transform

from cardlake.functions.csv_fields import split_fields, unquote
from cardlake.quality.card_ids import suggest_known_ids
from tests.support import assert_rows_equal, create_df


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def parse_csv_line_strict(line: str) -> list[str] | None:
    """Parse a line with the lenient `csv.reader`, returning None if no valid quoting of the fields reproduces it."""
    fields = next(csv.reader([line])) or [""]
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if '"' in field or "," in field else [field]),
        ]
        for field in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def classify_edit(input_id: str, known_id: str) -> str | None:
    def get_deletion_variants(text: str) -> set[str]:
        return {text[:i] + text[i + 1 :] for i in range(len(text))}

    if len(input_id) != len(known_id):
        return (
            "insert"
            if input_id in get_deletion_variants(known_id)
            else "delete" if known_id in get_deletion_variants(input_id) else None
        )
    mismatches = [i for i in range(len(input_id)) if input_id[i] != known_id[i]]
    if (
        len(mismatches) == 2
        and mismatches[1] == mismatches[0] + 1
        and sorted(input_id) == sorted(known_id)
    ):
        return "swap"
    return "replace" if len(mismatches) == 1 else None


def test_csv_splitting(spark):
    lines = generate_all_strings('a",', 7)
    fields = transform(split_fields(col("line")), unquote)
    actual = create_df(spark, "line STRING", [(line,) for line in lines]).select(
        "line", fields
    )
    assert_rows_equal(actual, [(line, parse_csv_line_strict(line)) for line in lines])


def test_suggests_known_ids_within_one_edit(spark):
    ids = generate_all_strings("a \U0001f4b3", 4)
    known_ids = ids[::3]
    pairs = [
        (input_id, known_id, classify_edit(input_id, known_id))
        for input_id in ids
        if input_id not in known_ids
        for known_id in known_ids
    ]
    feed, known_cards = (
        create_df(spark, "card_id STRING", [(card_id,) for card_id in card_ids])
        for card_ids in (ids, known_ids)
    )
    assert_rows_equal(
        suggest_known_ids(feed, known_cards), [pair for pair in pairs if pair[2]]
    )
