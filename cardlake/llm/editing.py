"""Apply edits computed from hashes to the original documents, shuffling the documents only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

# Rows with the same id and text are one document. The hash stops edits from matching a different text with that id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text``, dropping rows with a null id or text."""
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    return texts.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def apply_edits(
    docs: DataFrame, edits: DataFrame, *steps: dict[str, Column]
) -> DataFrame:
    """Left-join ``edits`` (at most one row per ``DOCUMENT_KEY``) and derive columns from them and ``text`` in steps.

    The last step's columns replace or are appended to those of ``docs``. Passthrough columns use temporary aliases.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"_kept_{index}"
        for index, name in enumerate(docs.columns)
    ]
    keyed = docs.toDF(*aliases).withColumn("text_hash", xxhash64("text"))
    # Never broadcast the edits: they grow with the corpus and are much larger in memory than on disk. A shuffle
    # hash join also avoids sorting the texts.
    joined = keyed.join(edits.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    for step in steps[:-1]:
        joined = joined.withColumns(step)
    outputs = dict(steps[-1])
    doc_columns = [
        outputs.pop(name.lower(), col(alias)).alias(name)
        for name, alias in zip(docs.columns, aliases)
    ]
    return joined.select(
        *doc_columns, *(column.alias(name) for name, column in outputs.items())
    )


def remove_lines(docs: DataFrame, removals: DataFrame, output_col: str) -> DataFrame:
    """Remove the lines given by ``DOCUMENT_KEY`` and zero-based ``line``, listing their numbers in ``output_col``."""
    removed = col("removed")
    text = when(removed.isNull(), col("text")).otherwise(
        remove_lines_from_text(removed)
    )
    line_numbers = coalesce(removed, array().cast("array<int>"))
    return apply_edits(
        docs, removed_lines(removals), {"text": text, output_col: line_numbers}
    )


def removed_lines(removals: DataFrame) -> DataFrame:
    """Collect the distinct ``line`` numbers per ``DOCUMENT_KEY`` into the sorted array ``removed``."""
    return removals.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("line")).alias("removed")
    )


def remove_lines_from_text(line_numbers: Column) -> Column:
    """Return ``text`` with the given zero-based lines removed."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), array_size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda index: get(lines, index)), "\n")

    # Bind the split to a lambda argument so it runs once. As a column, a later filter would inline it for every line.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]
