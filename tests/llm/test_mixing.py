"""Test that raking meets every marginal target and matches iterative proportional fitting (IPF) in NumPy."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardlake.llm import recipe
from cardlake.llm.jobs import source_mixture
from cardlake.llm.mixing import MarginalTarget, assign_keyword_topic, with_mixture
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    add_conflicting_columns,
    split_words,
)
from tests.support import get_dataset_path

TARGETS = {"source": [2, 1, 1], "lang": [3, 2]}


def test_probabilities_match_reference_ipf_and_sample_meets_targets(spark):
    rng = np.random.default_rng(0)
    source = rng.choice(3, 30_000, p=[0.6, 0.25, 0.15])
    lang = (rng.random(30_000) < 0.2 + 0.2 * source).astype(int)
    topic = rng.integers(3, size=30_000) + source // 2
    tokens = rng.integers(50, 150, 30_000)
    rows = np.column_stack([np.arange(30_000), source, lang, topic, tokens]).tolist()
    docs = spark.createDataFrame(
        rows, "doc_id long, source int, lang int, topic int, n_tokens int"
    )
    marginals = [
        MarginalTarget(name, dict(enumerate(weights)))
        for name, weights in TARGETS.items()
    ]
    mixed = with_mixture(
        docs, [*marginals, MarginalTarget("topic")], fraction=0.3, tolerance=1e-4
    ).toPandas()

    cell_tokens = np.zeros((3, 2, 4))
    np.add.at(cell_tokens, (source, lang, topic), tokens)
    target_shares = [
        np.divide(weights, sum(weights))
        for weights in (*TARGETS.values(), cell_tokens.sum(axis=(0, 1)))
    ]
    fitted = cell_tokens.copy()
    for axis in [0, 1, 2] * 200:
        marginal_sums = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            0.3
            * tokens.sum()
            * target_shares[axis].reshape(marginal_sums.shape)
            / marginal_sums
        )
    cells = (mixed.source, mixed.lang, mixed.topic)
    assert np.allclose(mixed.probability, fitted[cells] / cell_tokens[cells], atol=1e-3)
    sample = mixed[mixed.sampled]
    for name, expected in zip([*TARGETS, "topic"], target_shares):
        assert np.allclose(
            sample.groupby(name).n_tokens.sum() / sample.n_tokens.sum(),
            expected,
            atol=0.015,
        )


def test_handles_underrepresented_unlisted_and_null_values(spark):
    rows = [
        (1, "big", 1000),
        (2, "scarce", 10),
        (3, "unnamed", 490),
        (4, None, 500),
        (5, "big", None),
        (6, "none", -3),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    mixed = with_mixture(
        docs,
        [
            MarginalTarget(
                "source", {"big": 2, "scarce": 1, None: 1, "none": 1, "absent": 9}
            )
        ],
    )
    assert [row.probability for row in sorted(mixed.collect())] == pytest.approx(
        [0.5, 1, 0, 0.5, 0.5, 0]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result = recipe.mix_corpus(docs).collect()
    assert len(result) == len(EDGE_CASE_ROWS) and {
        (row.cell, row.tokens) for row in result
    } == {("extra", "extra")}
    assert all(
        row.n_tokens == len(split_words(row.text)) and 0 <= row.probability <= 1
        for row in result
    )
    assert len({row.sampled for row in result if row.doc_id == 907}) == 1
    assert recipe.mix_corpus(docs.limit(0)).isEmpty()


def test_assigns_topic_by_most_frequent_long_word(spark):
    texts = [
        "harbours",
        "aardvark harbours, the the the harbours zeppelin",
        "zeppelin harbours",
        "too short",
        None,
    ]
    topics = (
        documents(spark, enumerate(texts))
        .select(assign_keyword_topic(col("text"), topics=10**6))
        .collect()
    )
    assert topics[0] == topics[1] == topics[2] != (None,) and topics[3:] == [
        (None,),
        (None,),
    ]


def test_physical_plan_has_no_python_udfs(spark):
    plan = (
        source_mixture(spark, get_dataset_path("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan
