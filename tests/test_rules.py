"""Tests for business rules at their boundary values and for benefit pricing with custom discounts."""

from datetime import date

import pytest

from cardlake.rules import jobs
from tests.awkward_data import BENEFIT_TERMS, EQUIVALENCES, TARIFFS, write_tables
from tests.support import assert_rows_equal

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tx_counts = {
        ("AT_20", MAY): 20,
        ("AT_21", MAY): 21,
        ("SPREAD", MAY): 11,
        ("SPREAD", JUNE): 10,
        ("GOLD", MAY): 30,
    }
    tables = {
        "customers": [
            (1, "two active", "Gold", MAY),
            (2, "one active", "Gold", MAY),
            (3, "silver", "Silver", MAY),
        ],
        "cards": [
            (n, 1 + n // 2, "Norte", "Blocked" if n == 2 else "Active")
            for n in range(6)
        ],
        "cards_processor_a": [
            ("AT_20", 2, "BRONZE_A", "OPEN_A"),
            ("AT_21", 1, "BRONZE_A", "OPEN_A"),
            ("AT_21", 1, "BRONZE_A", "OPEN_A"),
            ("SPREAD", 3, "BRONZE_A", "OPEN_A"),
            ("GOLD", 2, "GOLD_A", None),
            ("UNPRICED", 1, "NEW_A", "OPEN_A"),
        ],
        "transactions_anomalies": [
            (None, card, 1.0, str(month), None)
            for (card, month), count in tx_counts.items()
            for _ in range(count)
        ],
        "equivalence_table_extended": EQUIVALENCES,
        "financial_rules": TARIFFS,
    }
    return write_tables(tmp_path_factory.mktemp("rules"), tables)


def test_high_usage_requires_21_transactions_in_one_month(spark, data_dir):
    assert_rows_equal(jobs.high_usage_bronze(spark, data_dir), [("AT_21", MAY, 21)])


def test_bills_each_card_monthly_and_discounts_only_high_usage_bronze_months(
    spark, data_dir
):
    bills_df = jobs.reduced_commission_billing(
        spark, data_dir, billed_from=MAY, discount=0.25
    )
    list_costs = {
        "AT_20": 51.0,
        "AT_21": 51.0,
        "SPREAD": 51.0,
        "GOLD": 47.0,
        "UNPRICED": None,
    }
    expected = {
        (card, month): cost
        for card, cost in list_costs.items()
        for month in (MAY, JUNE)
    }
    expected["AT_21", MAY] = 49.0
    assert_rows_equal(
        bills_df.select("card_id", "month", "billed_cost"),
        [(*key, cost) for key, cost in expected.items()],
    )
    assert_rows_equal(
        bills_df.filter("reduced").select(
            "tx_count", "list_commission", "billed_commission"
        ),
        [(21, 8.0, 6.0)],
    )


def test_billing_respects_period_card_lifecycle_and_benefit_terms(spark, tmp_path):
    april = date(2026, 4, 1)
    tables = {
        "cards_processor_a": [
            ("BUSY", 1, "BRONZE_A", "OPEN_A"),
            ("CLOSED", 1, "GOLD_A", "ENDED_A"),
        ],
        "cards_processor_b": [
            ("NEW", 1, "YOUTH_B", "FROZEN_B", date(2026, 5, 31)),
            ("UNISSUED", 1, "YOUTH_B", "LIVE_B", date(2026, 7, 1)),
        ],
        "transactions_anomalies": [
            (1, "BUSY", 1.0, day, None) for day in ["2016-03-03", *["2026-06-02"] * 21]
        ],
        "equivalence_table_extended": EQUIVALENCES,
        "financial_rules": TARIFFS,
        "benefit_terms": BENEFIT_TERMS,
    }
    bills_df = jobs.reduced_commission_billing(
        spark, write_tables(tmp_path, tables), billed_from=april
    )
    # June keeps the tariff's rate but uses the lowest commission (3) and fee (1) from the benefit terms.
    high_usage_bills = [
        ("BUSY", april, 51.0),
        ("BUSY", MAY, 51.0),
        ("BUSY", JUNE, 44.0),
    ]
    assert_rows_equal(
        bills_df.select("card_id", "month", "billed_cost"),
        [*high_usage_bills, ("NEW", MAY, 30.0), ("NEW", JUNE, 30.0)],
    )


def test_only_gold_customers_with_two_active_cards_get_premium_prices(spark, data_dir):
    assert_rows_equal(jobs.premium_customers(spark, data_dir), [(1, "two active")])
    prices_df = jobs.premium_benefit_pricing(
        spark, data_dir, commission_discount=0.5, rate_discount=0.1
    )
    assert_rows_equal(
        prices_df.select(
            "customer_id", "card_id", "list_cost", "premium_cost", "saving"
        ),
        [(1, "AT_21", 51.0, 43.0, 8.0), (1, "UNPRICED", None, None, None)],
    )


def test_gold_card_with_null_status_is_not_migrated(spark, data_dir):
    assert jobs.migrate_gold(spark, data_dir).filter("migrated").isEmpty()


def test_rejects_discount_above_100_percent(spark, data_dir):
    with pytest.raises(ValueError, match="discount"):
        jobs.premium_benefit_pricing(spark, data_dir, commission_discount=50)
