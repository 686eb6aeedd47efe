"""Check reports on a small synthetic dataset against results calculated by hand, independently of the SQL queries."""

from datetime import date, datetime

import pytest

from cardlake.analytics import jobs as analytics
from cardlake.integration import jobs as integration
from cardlake.quality import jobs as quality
from cardlake.rules import jobs as rules
from tests.awkward_data import write_tables
from tests.support import assert_rows_equal

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)
NOON = datetime(2026, 3, 10, 12)
LATER = datetime(2026, 3, 20)

TABLES = {
    "customers": [
        (1, "Ana", "Gold", date(2026, 3, 5)),
        (2, "Bo", None, APRIL),
        (3, "Cy", "Gold", date(2026, 3, 9)),
    ],
    "cards": [
        (10, 1, "Norte", "Active"),
        (11, 1, "Norte", "blocked"),
        (20, 2, "Norte", "Blocked"),
    ],
    "card_transactions": [
        (1, 10, 10.0, date(2026, 3, 25)),
        (1, 10, 10.0, date(2026, 3, 25)),
        (2, 20, 5.0, date(2026, 3, 26)),
        (3, 11, -4.0, APRIL),
        (4, 20, None, None),
        (5, 99, 7.0, APRIL),
    ],
    "cards_processor_a": [
        ("A1", 1, "GOLD_A", "OPEN_A"),
        ("A1", 2, "GOLD_A", "OPEN_A"),
        ("A2", 1, "SOLO_A", "OPEN_A"),
        ("A3", 1, "NEW_A", "OPEN_A"),
    ],
    "cards_processor_b": [("B1", 3, "GOLD_B", "FROZEN_B", date(2019, 12, 31))],
    "equivalence_table_extended": [
        ("card_type", "GOLD_A", "GOLD_B", "GOLD"),
        ("card_type", "SOLO_A", None, "SOLO"),
        ("status", "OPEN_A", None, "ACTIVE"),
        ("status", "REOPENED_A", None, "ACTIVE"),
        ("status", "BLOCKED_A", "FROZEN_B", "BLOCKED"),
    ],
    # The monthly costs of these tariffs are 40, 20, 30 and 3.
    "financial_rules": [
        ("A", "GOLD_A", 0.03, 6.0, 4.0),
        ("A", "SOLO_A", 0.01, 6.0, 4.0),
        ("B", "GOLD_B", 0.02, 6.0, 4.0),
        ("B", None, 0.001, 1.0, 1.0),
    ],
    "processor_card_updates": [
        (1, "A", "A1", 1, "GOLD_A", "OPEN_A", None, False, LATER),
        (2, "A", "A1", 1, "GOLD_A", "OPEN_A", None, False, NOON),
        (3, "A", "A1", 1, "GOLD_A", "BLOCKED_A", None, False, NOON),
        (4, "A", "A1", 1, "GOLD_A", "BLOCKED_A", None, False, datetime(2026, 3, 15)),
        (5, "A", "A2", 1, "SOLO_A", "REOPENED_A", None, False, NOON),
        (6, "A", "A3", None, None, None, None, True, NOON),
        (7, "B", "B2", 3, "GOLD_B", None, None, False, NOON),
        (8, "B", "B1", None, None, None, None, True, None),
    ],
    "transactions_anomalies": [
        (1, "A1", 1.0, "2026-03-10", None),
        (2, "A1", 2.0, "2026-03-11", None),
        (3, "A1", 4.0, "2026-03-20", None),
        (4, "A1", 8.0, "2026-03-21", None),
        (5, "A3", 16.0, "2026-04-02", None),
        (6, " b1", 3.0, "2026-04-02", None),
        (7, "B1", 3.0, "2026/04/03", None),
        (8, "B1", 3.0, "03/04/2026", None),
        (9, "b1", -3.0, "2026-04-02", None),
    ],
    "product_rules": [
        (1, "A", "GOLD_A", "BLOCKED_A", None, "GOLD"),
        (2, None, None, None, date(2020, 1, 1), "LEGACY"),
        (3, None, "GOLD_B", None, None, "GOLD"),
    ],
}

EXPECTED = {
    analytics.customer_profile: [
        (1, "Gold", 2, 1, 0, 3, 3, 1600, date(2026, 3, 25), APRIL),
        (2, None, 1, 0, 1, 1, 2, 500, date(2026, 3, 26), date(2026, 3, 26)),
        (3, "Gold", 0, 0, 0, 1, 0, 0, None, None),
    ],
    # Bo's purchase predates registration, and Ana's April transaction is a refund.
    analytics.registration_cohort_activity: [(MARCH, MARCH, 2, 1, 0.5)],
    # A1 lost a cardholder, A2's new code maps to the same standard status, and B1's update has no timestamp.
    integration.master_load_diff: [
        ("A", "A1", "changed"),
        ("A", "A3", "removed"),
        ("B", "B2", "added"),
    ],
    integration.card_version_history: [
        ("A", "A1", 1, 1, "GOLD_A", "BLOCKED_A", False, NOON, LATER),
        ("A", "A1", 2, 1, "GOLD_A", "OPEN_A", False, LATER, None),
        ("A", "A2", 1, 1, "SOLO_A", "REOPENED_A", False, NOON, None),
        ("A", "A3", 1, None, None, None, True, NOON, None),
        ("B", "B2", 1, 3, "GOLD_B", None, False, NOON, None),
    ],
    # The card is unblocked at 00:00 on the 20th, but only updates strictly before the start of a day apply to it.
    integration.spend_while_blocked: [
        (2, "A1", 2.0, date(2026, 3, 11), 3, NOON),
        (3, "A1", 4.0, date(2026, 3, 20), 4, datetime(2026, 3, 15)),
    ],
    integration.master_cost_rollup: [
        *(
            (3, "A", card_type, "ACTIVE", *metrics)
            for card_type, *metrics in [
                ("GOLD", 2, 0, 80.0, 40.0),
                ("SOLO", 1, 0, 20.0, 20.0),
            ]
        ),
        (3, "A", None, "ACTIVE", 1, 1, None, None),
        (3, "B", "GOLD", "BLOCKED", 1, 0, 30.0, 30.0),
        (2, "A", "GOLD", None, 2, 0, 80.0, 40.0),
        (2, "A", "SOLO", None, 1, 0, 20.0, 20.0),
        (2, "A", None, None, 1, 1, None, None),
        (2, "B", "GOLD", None, 1, 0, 30.0, 30.0),
        (1, "A", None, None, 4, 1, 100.0, 100 / 3),
        (1, "B", None, None, 1, 0, 30.0, 30.0),
        (0, None, None, None, 5, 1, 130.0, 32.5),
    ],
    integration.customer_monthly_cost: [(1, "Gold", 3, 1, 60.0), (2, None, 1, 0, 40.0)],
    integration.group_monthly_cost: [(1, 2, 3, 60.0)],
    # SOLO_A has no equivalent at processor B and must not match B's tariff with a null card type.
    integration.processor_switch_savings: [("A", "A1", "GOLD_A", 40.0, 30.0, 10.0)],
    integration.clean_spend_by_product: [
        (MARCH, "A", "GOLD", 4, 1, 15.0),
        (APRIL, "A", None, 1, 1, 16.0),
    ],
    rules.apply_product_rules: [
        *[("A", "A1", "GOLD_A", 1, "GOLD")] * 2,
        ("A", "A2", "SOLO_A", None, None),
        ("A", "A3", "NEW_A", None, None),
        ("B", "B1", "GOLD_B", 2, "LEGACY"),
    ],
    rules.product_rule_audit: [
        (1, "GOLD", True, 2, 2, 0),
        (2, "LEGACY", False, 1, 1, 4),
        (3, "GOLD", True, 1, 0, 0),
    ],
    quality.repairable_rows: [
        (6, "B1", 3.0, date(2026, 4, 2), "unknown_card"),
        (7, "B1", 3.0, date(2026, 4, 3), "malformed_date"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hand_worked"), TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert_rows_equal(job(spark, data_dir), EXPECTED[job])


def test_kpi_cube_distinguishes_null_values_from_subtotals(spark, data_dir):
    groups = [
        (0, MARCH, "Gold", 2, 20.0, 1),
        (0, MARCH, None, 1, 5.0, 1),
        (0, APRIL, "Gold", 1, -4.0, 1),
        (0, None, None, 1, None, 1),
        (2, MARCH, None, 3, 25.0, 2),
        (2, APRIL, None, 1, -4.0, 1),
        (2, None, None, 1, None, 1),
        (4, None, "Gold", 3, 16.0, 1),
        (4, None, None, 2, 5.0, 1),
        (6, None, None, 5, 21.0, 2),
    ]
    expected = [
        (grouping_id + network_bit, month, segment, network, *metrics)
        for grouping_id, month, segment, *metrics in groups
        for network_bit, network in enumerate(["Norte", None])
    ]
    assert_rows_equal(analytics.kpi_cube(spark, data_dir), expected)


def test_rolling_weekly_total_covers_only_seven_days(spark, data_dir):
    inactive_days = [(date(2026, 3, day), 0, 0, 2500, 2500) for day in range(27, 32)]
    active_days = [
        (date(2026, 3, 25), 2, 2000, 2000, 2000),
        (date(2026, 3, 26), 1, 500, 2500, 2500),
    ]
    days = [*active_days, *inactive_days, (APRIL, 1, -400, 100, 2100)]
    assert_rows_equal(
        analytics.rolling_daily_volume(spark, data_dir),
        [("Norte", *day) for day in days],
    )
