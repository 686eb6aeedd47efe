"""Sample a corpus so that its tokens match target proportions of source, language and topic simultaneously.

Tokens are summed per cell, a combination of values of those columns. Iterative proportional fitting (raking) then
scales the cells to each margin in turn until the weights converge, and each document is sampled with its cell's
weight. The iterations only process the cell table, and the module uses only built-in Spark functions.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    coalesce,
    col,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cardlake.functions.columns import named
from cardlake.operators.joins import lookup_join
from cardlake.sources.scratch import delete_materialized, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarginalTarget:
    """The target marginal distribution of one column.

    ``weights`` maps values to relative weights. Unlisted values get weight 0, and the key None matches null.
    Without weights, a value's share is proportional to its token count raised to ``exponent``: 1 preserves the
    distribution, and 0 makes it uniform.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0


def with_mixture(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    tokens_col: str = "n_tokens",
    fraction: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iterations: int = 30,
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``sampled`` flag, targeting ``fraction`` of all tokens.

    Sampling is without replacement: a value with fewer tokens than its target contributes all of them. Fitting stops
    when an iteration reallocates less than ``tolerance`` of the tokens. If targets conflict, the last margin takes
    precedence.

    Null is a distinct value in every margin, and null or negative token counts are treated as 0. A cell without tokens
    has probability 0. The random draw depends only on the seed, doc_id and token count, so duplicate rows are sampled
    together.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    if not margins or any(
        weight < 0 for margin in margins for weight in (margin.weights or {}).values()
    ):
        raise ValueError("mixing needs at least one margin, and no negative weight")
    cell_key = struct(
        *(named(margin.column).alias(f"value_{i}") for i, margin in enumerate(margins))
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("probability", "sampled")
    ]
    temp_aliases = {name: f"column_{i}" for i, name in enumerate(passthrough_cols)}
    keyed_docs = docs.select(
        *(named(name).alias(alias) for name, alias in temp_aliases.items()),
        cell_key.alias("cell"),
        greatest(named(tokens_col).cast("long"), lit(0)).alias("tokens"),
        (
            shiftrightunsigned(xxhash64(lit(seed), "doc_id", named(tokens_col)), 11)
            / 2**53
        ).alias("draw"),
    )
    cells = materialize(
        keyed_docs.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .filter(col("tokens") > 0)
    )
    fitted_cells = _rake_weights(
        _with_targets(cells, margins, fraction), len(margins), tolerance, max_iterations
    )
    probability = coalesce("probability", lit(0.0))
    return lookup_join(
        keyed_docs, fitted_cells.select("cell", "probability"), ["cell"], "left"
    ).select(
        *(col(alias).alias(name) for name, alias in temp_aliases.items()),
        probability.alias("probability"),
        (col("draw") < probability).alias("sampled"),
    )


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, as a token count that needs no tokenizer. Null text counts as 0."""
    return array_size(
        array_remove(split(coalesce(text, lit("")), r"[\x20\x09-\x0D]"), "")
    ).cast("long")


def assign_keyword_topic(text: Column, topics: int = 8, min_letters: int = 7) -> Column:
    """Return the hash bucket of the text's most frequent long word, as a coarse topic for corpora without topic labels.

    Ties go to the word that sorts first. The topic is null if no word has at least ``min_letters`` letters.
    """
    keywords = sort_array(
        regexp_extract_all(text, lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    )

    def update_state(state: Column, word: Column) -> Column:
        run_length = when(word == state["word"], state["run"] + 1).otherwise(1)
        top_word = when(run_length > state["most"], word).otherwise(state["best"])
        return build_state(
            word, run_length, top_word, greatest(run_length, state["most"])
        )

    def build_state(
        word: Column, run_length: Column, top_word: Column, top_count: Column
    ) -> Column:
        return struct(
            word.alias("word"),
            run_length.alias("run"),
            top_word.alias("best"),
            top_count.alias("most"),
        )

    def assign_bucket(state: Column) -> Column:
        return when(state["most"] > 0, pmod(F.hash(state["best"]), lit(topics)))

    return aggregate(
        keywords,
        build_state(lit(""), lit(0), lit(""), lit(0)),
        update_state,
        assign_bucket,
    )


def _with_targets(
    cells: DataFrame, margins: Sequence[MarginalTarget], fraction: float
) -> DataFrame:
    """Add an initial ``weight`` and, for each margin, the target token count of the cell's value."""
    margin_indices = range(len(margins))
    for i, margin in enumerate(margins):
        value = col(f"cell.value_{i}")
        available_tokens = col(f"supply_{i}")
        cells = cells.withColumn(
            f"supply_{i}", F.sum("tokens").over(Window.partitionBy(value))
        )
        cells = cells.withColumn(
            f"claim_{i}", _compute_target_weight(margin, value, available_tokens)
        )
    cells = materialize(cells)
    # Prorate each value's target weight across its cells, so that summing over cells counts every value once.
    weight_sums = [
        F.sum(col(f"claim_{n}") * col("tokens") / col(f"supply_{n}"))
        for n in margin_indices
    ]
    total_tokens, *total_weights = cells.agg(F.sum("tokens"), *weight_sums).first()
    tokens_per_weight = [
        fraction * total_tokens / total if total else 0.0 for total in total_weights
    ]
    targets = (
        least(col(f"claim_{n}") * tokens_per_weight[n], f"supply_{n}").alias(
            f"target_{n}"
        )
        for n in margin_indices
    )
    return cells.select(
        "cell",
        "tokens",
        *targets,
        *(lit(1.0).alias(name) for name in ("weight", "probability")),
    )


def _compute_target_weight(
    margin: MarginalTarget, value: Column, available_tokens: Column
) -> Column:
    if margin.weights is None:
        return F.pow(available_tokens, margin.exponent)
    weight_map = {
        key: float(weight) for key, weight in margin.weights.items() if key is not None
    }
    mapped_weight = (
        try_element_at(
            map_from_arrays(lit([*weight_map]), lit([*weight_map.values()])), value
        )
        if weight_map
        else None
    )
    return coalesce(
        when(value.isNull(), float(margin.weights.get(None, 0))).otherwise(
            mapped_weight
        ),
        lit(0.0),
    )


def _rake_weights(
    cells: DataFrame, margin_count: int, tolerance: float, max_iterations: int
) -> DataFrame:
    """Fit the cell weights by iterative proportional fitting.

    A cell's weight is the product of its values' scaling factors, and its probability is that weight capped at 1.
    """
    probability = least("weight", lit(1.0))
    previous_dfs = []
    for _ in range(max_iterations):
        for i in range(margin_count):
            expected_tokens = F.sum(col("tokens") * probability).over(
                Window.partitionBy(f"cell.value_{i}")
            )
            factor = coalesce(try_divide(f"target_{i}", expected_tokens), lit(0.0))
            cells = cells.withColumn("weight", col("weight") * factor)
        token_delta = F.sum(col("tokens") * F.abs(probability - col("probability")))
        observation = Observation()
        cells = cells.observe(
            observation,
            try_divide(token_delta, F.sum(col("tokens") * probability)).alias("moved"),
        )
        cells = materialize(cells.withColumn("probability", probability))
        delete_materialized(*previous_dfs)
        previous_dfs = [cells]
        if (observation.get["moved"] or 0) < tolerance:
            return cells
    log.warning(
        "the mixture had not settled after %d sweeps; its targets may conflict",
        max_iterations,
    )
    return cells
