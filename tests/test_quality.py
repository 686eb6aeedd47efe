"""Tests for data cleaning and quality report properties that the SQL comparisons do not cover."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cardlake.defaults import BUSINESS_DATE
from cardlake.functions.dates import parse_date
from cardlake.operators import sizing
from cardlake.quality import (
    amount_limits,
    card_ids,
    checks,
    cleaning,
    diagnostics,
    jobs,
    profiling,
    report,
)
from cardlake.schemas import CARDS_SCHEMA, FEED_SCHEMA, LEDGER_SCHEMA, STRING, schema
from cardlake.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    read_published_lines,
)


def test_parse_date_requires_valid_date_in_exact_format(spark):
    invalid_dates = [
        "2026",
        "2026-6-1",
        " 2026-06-01",
        "2026-06-01T00:00",
        "2026-02-29",
        "0000-01-01",
        "01/06/2026",
    ]
    df = create_df(
        spark, "text STRING", [(text,) for text in ["2024-02-29", *invalid_dates]]
    )
    assert_rows_equal(
        df.select(parse_date(col("text")).alias("day")).dropna(), [(date(2024, 2, 29),)]
    )
    assert_rows_equal(
        df.select(parse_date(col("text"), "dd/MM/yyyy").alias("day")).dropna(),
        [(date(2026, 6, 1),)],
    )


def test_cleaning_accounts_for_every_row_and_is_idempotent(awkward):
    clean_df = cleaning.filter_clean_rows(
        awkward.feed, awkward.known_cards, BUSINESS_DATE
    )
    rejected_df = cleaning.rejected_rows(
        awkward.feed, awkward.known_cards, BUSINESS_DATE
    )
    assert clean_df.count() + rejected_df.count() == awkward.feed.count()
    assert_rows_equal(
        cleaning.filter_clean_rows(clean_df, awkward.known_cards, BUSINESS_DATE),
        clean_df,
    )


def test_future_dates_are_relative_to_business_date(spark, awkward_dir):
    business_date = date(2026, 5, 20)
    assert (
        jobs.clean_transactions(spark, awkward_dir, as_of=business_date)
        .agg(F.max("tx_date"))
        .first()[0]
        == business_date
    )
    assert (
        jobs.future_dates(spark, awkward_dir, as_of=business_date)
        .agg(F.min("tx_date"))
        .first()[0]
        == "2026-06-15"
    )


@pytest.mark.parametrize("extra", [[], ["note, internal", "a.b", "count", "`x`"]])
def test_undocumented_columns_are_reported_and_dropped(spark, extra):
    row = (1, "A1", 2.0, "2026-06-17", *[None] * len(extra))
    feed_df = create_df(
        spark, schema(FEED_SCHEMA, **dict.fromkeys(extra, STRING)), [row, row]
    )
    known_cards_df = create_df(spark, "card_id STRING", [("A1",)])
    findings_df = report.build_report_entries(
        feed_df, known_cards_df, BUSINESS_DATE
    ).filter("total > 0")
    column_findings = [
        entry
        for name in extra
        for entry in [("campos_no_documentados", name, 1), ("nulls", name, 2)]
    ]
    assert_rows_equal(
        findings_df,
        [("duplicados", None, 1), ("duplicados_tx_id", None, 1), *column_findings],
    )
    assert (
        cleaning.filter_clean_rows(feed_df, known_cards_df, BUSINESS_DATE).columns
        == FEED_SCHEMA.names
    )
    assert cleaning.rejected_rows(feed_df, known_cards_df, BUSINESS_DATE).columns == [
        *feed_df.columns,
        "reasons",
    ]


@pytest.mark.parametrize(("negatives", "page_count"), [(10, 1), (150_000, 2)])
def test_paginated_report_has_stable_schema_and_complete_id_lists(
    spark, tmp_path, negatives, page_count
):
    feed_df = spark.range(negatives).selectExpr(
        "id AS tx_id", "'A1' AS card_id", "-1d AS amount", "'x' AS tx_date"
    )
    entries_df = report.build_report_entries(
        feed_df, create_df(spark, "card_id STRING", [("A1",)]), BUSINESS_DATE
    )
    report.write_report(entries_df, str(tmp_path))
    pages = [
        json.loads(line) for line in read_published_lines(spark, tmp_path / "document")
    ]

    assert [(page["page"], page["pages"]) for page in pages] == [
        (n + 1, page_count) for n in range(page_count)
    ]
    assert all(
        len(page) == 12 and page["montos_negativos"] == negatives for page in pages
    )
    assert sorted(
        tx_id for page in pages for tx_id in page["tx_ids_monto_negativo"]
    ) == list(range(negatives))


def test_quality_gate_thresholds_are_per_check_and_inclusive(spark):
    counts = [("rows_read", 100), ("duplicados", 29), ("nulls_amount", 1)]
    counts = create_df(spark, "check_name STRING, observed BIGINT", counts)
    assert_rows_equal(
        checks.gate_verdicts(counts, {"duplicados": 0.29, "nulls_amount": 0.009}),
        [("duplicados", 29, 29, True, False), ("nulls_amount", 1, 0, False, False)],
    )
    with pytest.raises(ValueError, match="limits"):
        checks.gate_verdicts(counts, {"misspelt": 0.1})


def test_deduplication_accounts_for_every_clean_row(spark, awkward, tmp_path):
    deduplicated_df = jobs.deduplicate_clean_feed(spark, awkward.folder, str(tmp_path))
    disputed_df = read_table(spark, f"{tmp_path}/disputed_transactions")
    clean_df = cleaning.filter_clean_rows(
        awkward.feed, awkward.known_cards, BUSINESS_DATE
    )
    assert_rows_equal(
        disputed_df.drop("reason"), clean_df.join(deduplicated_df, "tx_id", "left_anti")
    )
    assert_rows_equal(
        disputed_df.select(col("tx_id").isNull(), "reason").distinct(),
        [(True, "missing_tx_id"), (False, "conflicting_tx_id")],
    )


def test_incident_requires_reject_rate_above_twice_the_28_day_baseline(spark):
    rejects_by_day = {
        "2026-01-01": 3,
        "2026-01-29": 6,
        "2026-02-27": 1,
        "2026-02-28": 3,
    }
    rows = [
        (n, "A1", float(n >= reject_count), day)
        for day, reject_count in rejects_by_day.items()
        for n in range(10)
    ]
    known_cards_df = create_df(spark, "card_id STRING", [("A1",)])
    trend_df = diagnostics.daily_reject_trend(
        create_df(spark, FEED_SCHEMA, rows), known_cards_df, BUSINESS_DATE
    ).orderBy("tx_date")
    actual = trend_df.select("baseline_rate", "incident").collect()
    assert actual == [(None, False), (0.3, False), (None, False), (0.1, True)]


def test_sigma_clipping_matches_brute_force_over_multiple_iterations(spark):
    amounts = np.exp(np.random.default_rng(0).standard_t(2, 2000))
    inliers, iterations = amounts, 0
    while (
        outlier_mask := np.abs(np.log(inliers) - np.log(inliers).mean())
        > 3 * np.log(inliers).std() + 1e-9
    ).any():
        inliers = inliers[~outlier_mask]
        iterations = iterations + 1
    assert iterations > 3

    ledger_df = create_df(
        spark,
        LEDGER_SCHEMA,
        [(0, 1, amount, None) for amount in amounts] + [(0, 2, 0.1, None)] * 30,
    )
    cards_df = create_df(
        spark, CARDS_SCHEMA, [(1, None, None, None), (2, None, "flat", None)]
    )
    geometric_mean = np.exp(np.log(inliers).mean())
    assert_rows_equal(
        amount_limits.compute_sigma_clipped_limits(ledger_df, cards_df),
        [
            (
                None,
                len(inliers),
                len(amounts) - len(inliers),
                inliers.min(),
                inliers.max(),
                geometric_mean,
            ),
            ("flat", 30, 0, 0.1, 0.1, 0.1),
        ],
    )


def test_frequent_ids_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    card_id = (
        when(row_id % 3 == 0, "FLOOD")
        .when(row_id % 1500 < 5, "AT_LIMIT")
        .when(row_id % 1500 == 7, "RARE")
    )
    feed_df = spark.range(0, 300_000, 1, 6).select(
        card_id.otherwise(row_id.cast("string")).alias("card_id")
    )
    frequent_ids_df = card_ids.find_frequent_ids(
        feed_df, create_df(spark, "card_id STRING", [("AT_LIMIT",), ("RARE",)])
    )
    assert_rows_equal(
        frequent_ids_df, [("FLOOD", 100_000, False), ("AT_LIMIT", 600, True)]
    )


def test_high_cardinality_columns_are_profiled_with_bounded_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 25, raising=False)
    amounts = (
        [None] * 300
        + [float("nan")] * 100
        + [5.0] * 398
        + [0.0, -0.0]
        + [n + 0.5 for n in range(200)]
    )
    rows = [(n or None, amount, "ab"[n % 2]) for n, amount in enumerate(amounts)]
    profile_df = profiling.profile_columns(
        {"t": create_df(spark, "`tx.id` BIGINT, amount DOUBLE, kind STRING", rows)}
    )
    expected = [
        ("tx.id", 1000, 1, 999, 1),
        ("amount", 1000, 400, 202, 398),
        ("kind", 1000, 0, 2, 500),
    ]
    assert_rows_equal(profile_df.drop("table_name"), expected)
    num_partitions = max(40, spark.sparkContext.defaultParallelism)
    assert (
        get_physical_plan(profile_df).count(f", {num_partitions}), REPARTITION_BY_NUM")
        == 2
    )
