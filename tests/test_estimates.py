"""Test sketch estimates and stratified samples against exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cardlake.analytics import jobs, sketches, sql
from tests.support import arrow_to_rows, run_sql


def test_percentile_rank_error_is_within_one_percent(spark, any_dir):
    amounts = defaultdict(list)
    query = "SELECT tx_date, amount FROM card_transactions WHERE tx_date IS NOT NULL AND amount IS NOT NULL"
    for day, amount in arrow_to_rows(run_sql(query, any_dir)):
        for period in (str(day)[:7], "all"):
            amounts[period].append(amount)

    estimates = jobs.approx_amount_percentiles(spark, any_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (period, p) for period in sorted(amounts) for p in (50, 90, 99)
    ]
    for period, percentile, count, estimate in estimates:
        values = np.array(amounts[period])
        assert count == len(values)
        assert (values < estimate).sum() <= (percentile + 1) / 100 * count + 1
        assert (values <= estimate).sum() >= (percentile - 1) / 100 * count - 1


def test_active_card_estimates_are_within_five_percent(spark, any_dir):
    query = "SELECT tx_date, list(card_id) FROM card_transactions WHERE COLUMNS('card_id|tx_date') NOTNULL GROUP BY 1"
    cards_by_day = {
        day: set(ids) for day, ids in arrow_to_rows(run_sql(query, any_dir))
    }
    estimates = jobs.approx_active_cards(spark, any_dir).collect()
    assert sorted(row["tx_date"] for row in estimates) == sorted(cards_by_day)
    for day, daily_estimate, rolling_estimate in estimates:
        window_cards = set().union(
            *(
                ids
                for tx_date, ids in cards_by_day.items()
                if 0 <= (day - tx_date).days < 30
            )
        )
        assert daily_estimate == pytest.approx(len(cards_by_day[day]), rel=0.05, abs=2)
        assert rolling_estimate == pytest.approx(len(window_cards), rel=0.05, abs=2)


def test_sketch_size_is_bounded_for_large_inputs(spark):
    day = lit("2026-01-01").cast("date").alias("tx_date")
    ledger = spark.range(10**6).select(
        col("id").alias("card_id"), (col("id") / 100).alias("amount"), day
    )
    for sketch_df in (
        sketches.build_monthly_amount_sketches(ledger),
        sketches.build_daily_card_sketches(ledger),
    ):
        assert len(sketch_df.first()["sketch"]) < 30_000


def test_audit_sample_selects_one_percent_per_stratum(spark, any_dir):
    columns = "tx_id, segment, card_type, amount, tx_date"
    population = set(
        arrow_to_rows(
            run_sql(f"SELECT {columns} FROM ({sql.ENRICHED_TRANSACTIONS})", any_dir)
        )
    )
    sample = jobs.audit_sample(spark, any_dir).collect()

    sampled_rows = {row[:5] for row in sample}
    assert len(sampled_rows) == len(sample) and sampled_rows <= population
    stratum_sizes = Counter(row[1:3] for row in population)
    quotas = {
        (*stratum, size): math.ceil(size / 100)
        for stratum, size in stratum_sizes.items()
    }
    assert (
        Counter(
            (row["segment"], row["card_type"], row["stratum_size"]) for row in sample
        )
        == quotas
    )
