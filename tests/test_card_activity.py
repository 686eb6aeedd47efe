"""Test boundary conditions and partition sizing for per-card analytics."""

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id

from cardlake.analytics import card_activity
from cardlake.functions.money import cents
from cardlake.operators import sizing
from cardlake.schemas import LEDGER_SCHEMA
from tests.support import assert_rows_equal, create_df


def day(offset: int) -> date:
    return date(2026, 1, 1) + timedelta(offset)


def test_half_cents_round_away_from_zero(spark):
    expected = [(0.125, 13), (-0.125, -13), (0.124, 12), (19.99, 1999), (None, None)]
    amounts = create_df(spark, "amount DOUBLE", [pair[:1] for pair in expected])
    assert_rows_equal(amounts.select("amount", cents("amount")), expected)


def test_statement_orders_late_transactions_by_date(spark):
    rows = [
        (1, 7, 1.0, day(30)),
        (2, 7, 2.0, day(31)),
        (3, 7, None, day(0)),
        (4, 7, 4.0, day(30)),
    ]
    ledger = create_df(spark, LEDGER_SCHEMA, rows * 2)
    assert_rows_equal(
        card_activity.statement_lines(ledger).drop("card_id", "tx_date"),
        [(3, 1, 0, 0), (1, 2, 100, 100), (4, 3, 500, 500), (2, 4, 700, 200)],
    )
    assert_rows_equal(
        card_activity.find_late_transactions(ledger),
        [(3, day(0), day(31), 31), (4, day(30), day(31), 1)],
    )


def test_refund_matching_uses_sixty_day_lookback(spark):
    purchases = [
        (8, 7, 5.0, day(1)),
        (9, 7, 5.0, day(1)),
        (10, 7, 5.01, day(2)),
        (11, 6, 5.0, day(2)),
    ]
    refunds = [
        (1, 7, -5.0, day(0)),
        (2, 7, -5.0, day(1)),
        (3, 7, -5.0, day(61)),
        (4, 7, -5.0, day(62)),
    ]
    matched = card_activity.match_refunds(
        create_df(spark, LEDGER_SCHEMA, purchases + refunds)
    )
    assert_rows_equal(
        matched.select("tx_id", "purchase_tx_id", "days_between"),
        [(1, None, None), (2, 9, 0), (3, 9, 60), (4, None, None)],
    )


def test_outlier_requires_ten_purchases_and_amount_over_ten_times_median(spark):
    amounts = {1: [1.1] * 5 + [1.3] * 3 + [12.0, 12.01], 2: [1.0] * 8 + [99.0]}
    rows = [
        (100 * card + n, card, amount, None)
        for card, values in amounts.items()
        for n, amount in enumerate(values)
    ]
    assert_rows_equal(
        card_activity.find_amount_outliers(create_df(spark, LEDGER_SCHEMA, rows * 2)),
        [(109, 1, 12.01, 1.2)],
    )


@pytest.fixture
def long_ledger(spark, monkeypatch):
    """Return a skewed ledger sized for 40 tasks, with half the rows on one card and every purchase charged twice."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 500, raising=False)
    n = (col("id") / 2).cast("int")
    columns = "id", (n % 2 * n).cast("long"), n + 1.0, date_add(lit(day(0)), n % 90)
    return spark.range(20_000).select(*columns).toDF(*LEDGER_SCHEMA.names)


def count_rows_per_partition(df) -> list[int]:
    return list(
        Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


def test_double_charge_partition_count_scales_with_ledger_size(long_ledger):
    partition_sizes = count_rows_per_partition(
        card_activity.double_charges(long_ledger)
    )
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 750


def test_statement_partition_count_scales_with_ledger_size(long_ledger):
    lines = card_activity.statement_lines(long_ledger)
    assert max(count_rows_per_partition(lines)) < 1500
    hot_key_rows = lines.filter("card_id = 0").orderBy("tx_date", "tx_id").collect()
    running_totals = accumulate(100 * (1 + row.tx_id // 2) for row in hot_key_rows)
    assert [(row.line_no, row.running_cents) for row in hot_key_rows] == list(
        zip(range(1, 10_001), running_totals, strict=True)
    )


def test_duplicate_rows_do_not_skew_partitions(spark, long_ledger):
    duplicates_df = (
        spark.range(4000)
        .crossJoin(create_df(spark, LEDGER_SCHEMA, long_ledger.head(1)))
        .drop("id")
    )
    for job, row_limit in (
        (card_activity.statement_lines, 1500),
        (card_activity.double_charges, 750),
    ):
        result = job(long_ledger.union(duplicates_df))
        assert max(count_rows_per_partition(result)) < row_limit
        assert_rows_equal(result, job(long_ledger))
