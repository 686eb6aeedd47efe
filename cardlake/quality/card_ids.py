"""Diagnostics for unknown, mistyped and unusually frequent card ids in the feed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from cardlake.functions.columns import is_true
from cardlake.functions.text import swap_characters, normalize_id, remove_character
from cardlake.operators.joins import lookup_join
from cardlake.operators.sizing import sketch_merge_salt
from cardlake.quality.checks import unknown_card_counts

# A frequent-items sketch that tracks k ids has a count error of at most about 3 / k of all rows.
SKETCH_CAPACITY_FACTOR = 12


def explain_unknown_ids(
    feed: DataFrame, known_cards: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return each unknown id with its row count and likely ``cause``: formatting, new_card or unexplained."""
    unknown_df = unknown_card_counts(feed, known_cards).dropna()
    announced_df = (
        notices.select("card_id").distinct().withColumn("announced", lit(True))
    )
    lookup_df = known_cards.select(
        col("card_id").alias("tidied"), col("card_id").alias("repaired_id")
    )
    normalized_cols = {"tidied": normalize_id(col("card_id"))}
    enriched_df = unknown_df.join(announced_df, "card_id", "left").withColumns(
        normalized_cols
    )
    cause = (
        when(col("repaired_id").isNotNull(), "formatting")
        .when(col("announced"), "new_card")
        .otherwise("unexplained")
    )
    repaired_df = lookup_join(
        enriched_df,
        lookup_df,
        ["tidied"],
        "left",
        like=feed.withColumns(normalized_cols),
    )
    return repaired_df.select(
        "card_id", "row_count", cause.alias("cause"), "repaired_id"
    )


def suggest_known_ids(feed: DataFrame, known_cards: DataFrame) -> DataFrame:
    """Return every known id that is one ``edit`` from an unknown id: insert, delete, replace or swap.

    Known ids are indexed unchanged (``gap`` 0) and with the character at each position ``gap`` deleted. Unknown
    ids probe this index with only the edits that yield a known id length. The join key is a hash of the deletion
    position and the remaining text, so every joined pair is a match, except for collisions, which are filtered out.
    """
    known_id, raw_id, gap, pos, edit = map(
        col, ["suggested_id", "card_id", "gap", "position", "edit"]
    )
    index_text = when(gap == 0, known_id).otherwise(remove_character(known_id, gap))
    index_df = (
        known_cards.select(col("card_id").alias("suggested_id"))
        .withColumn("gap", explode(sequence(lit(0), F.length(known_id))))
        .select(xxhash64(gap, index_text).alias("key"), known_id, gap)
    )

    length = F.length(raw_id)
    known_lengths = known_cards.agg(collect_set(F.length("card_id"))).first()[0]
    can_insert, has_known_length, can_delete = (
        (length + delta).isin(known_lengths) for delta in (1, 0, -1)
    )
    edit_rules = {
        "insert": can_insert,
        "delete": can_delete & (pos <= length),
        "replace": has_known_length & (pos <= length),
        "swap": has_known_length & (pos < length),
    }
    probe_gap = when(edit.isin("insert", "replace"), pos).otherwise(0)
    probe_text = (
        when(edit == "insert", raw_id)
        .when(edit == "swap", swap_characters(raw_id, pos))
        .otherwise(remove_character(raw_id, pos))
    )
    probes_df = (
        unknown_card_counts(
            feed.filter(can_insert | has_known_length | can_delete), known_cards
        )
        .withColumn("position", explode(sequence(lit(1), length + 1)))
        .withColumn(
            "edit",
            explode(
                array(
                    *(when(condition, name) for name, condition in edit_rules.items())
                )
            ),
        )
        .dropna(subset=["edit"])
        .select(xxhash64(probe_gap, probe_text).alias("key"), raw_id, pos, edit)
    )
    matches_df = probes_df.join(index_df, "key").filter(
        is_true((probe_gap == gap) & (probe_text == index_text))
    )
    return matches_df.select(raw_id, known_id, edit).distinct()


def find_frequent_ids(
    feed: DataFrame, known_cards: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the ids that account for at least ``min_share`` of the rows with a card id, with a ``known`` flag.

    A fixed-size sketch finds heavy-hitter candidates without counting every id or shuffling the ids. A second
    pass counts only those candidates, so the reported counts are exact.
    """
    max_results = math.ceil(1 / min_share)
    sketch_capacity = lit(max_results * SKETCH_CAPACITY_FACTOR)
    ids_df = feed.select("card_id").dropna()
    sketch = call_function("approx_top_k_accumulate", col("card_id"), sketch_capacity)
    sketches_df = (
        ids_df.withColumn("lane", sketch_merge_salt())
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), sketch_capacity
    )
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(2 * max_results))
    summary = (
        sketches_df.groupBy(lit(True))
        .agg(top_k["item"].alias("ids"), F.sum("rows").alias("rows"))
        .first()
    )
    candidates, total_rows = (summary["ids"], summary["rows"]) if summary else ([], 0)

    is_candidate = col("card_id").isin(candidates)
    feed_candidates_df = ids_df.filter(is_candidate).withColumn("listed", lit(False))
    known_candidates_df = known_cards.filter(is_candidate).withColumn(
        "listed", lit(True)
    )
    return (
        feed_candidates_df.unionByName(known_candidates_df)
        .groupBy("card_id")
        .agg(
            count_if(~col("listed")).alias("estimated_rows"),
            F.max("listed").alias("known"),
        )
        .filter(col("estimated_rows") / total_rows >= min_share)
    )
