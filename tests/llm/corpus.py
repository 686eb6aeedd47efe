"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "sk ol rud ving hel mar bjo ak".split(),
    "south": "la mi cé to ña ri po za".split(),
    "east": "жа ко ли ну ст во ры де".split(),
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "score Probability sampled cell tokens text_hash removed removed_lines words cut row copy _salt".split()


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate words of one to four syllables, so that each short word is frequent and each long word is rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (
            *row,
            *("north", "web")[len(row) - 2 :],
            None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


EDGE_CASE_ROWS = [
    (901, None, None, None),
    (902, "", "north", "web"),
    (903, " \t\r\n\x0b\x0c", "north", None),
    (904, "12 34 ?!", None, "web"),
    (905, "ÉCOLE Straße \U0001f600 é \x00 <|endoftext|> it's\x1fOK", "south", "web"),
    (
        906,
        "\n".join(generate_text(seed, 400) for seed in range(9000, 9060)),
        "north",
        "books",
    ),
    (907, generate_text(907, 60), "north", "web"),
    (907, generate_text(907, 60), "north", "web"),
    (None, generate_text(908, 60), "north", "web"),
]
