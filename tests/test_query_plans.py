"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from cardlake.analytics import jobs as analytics
from cardlake.defaults import BUSINESS_DATE
from cardlake.deliveries import jobs as deliveries
from cardlake.integration import jobs as integration
from cardlake.quality import jobs as quality
from cardlake.quality.report import build_report_entries
from cardlake.sources.inputs import Inputs
from tests.support import (
    NO_BROADCAST_CONF,
    get_dataset_path,
    get_physical_plan,
    settings,
)


@pytest.fixture
def plan_of(spark):
    return lambda job: get_physical_plan(job(spark, get_dataset_path("sf0.01")))


@pytest.fixture
def nothing_fits_in_memory(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


def extract_shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    )


def test_master_pricing_uses_broadcast_joins_without_shuffle(plan_of):
    for job in (integration.standardize_codes, integration.monthly_total_cost):
        assert "BroadcastHashJoin" in plan_of(job)
        assert extract_shuffle_keys(plan_of(job)) == []


def test_deliveries_are_parsed_without_shuffle(plan_of):
    assert extract_shuffle_keys(plan_of(deliveries.csv_scan)) == []


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_per_card_volume_aggregation_shares_shuffle_with_join(plan_of):
    plan = plan_of(analytics.volume_by_card_type)
    assert extract_shuffle_keys(plan) == ["card_id", "card_id", "card_type"]
    assert "ReadSchema: struct<card_id:bigint,amount:double>" in plan


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_enrichment_shuffles_ledger_once_on_salted_key(plan_of):
    keys = extract_shuffle_keys(plan_of(analytics.enriched_transactions))
    assert keys == ["card_id, _salt", "card_id, _salt", "customer_id", "customer_id"]


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_cohort_purchase_filter_is_pushed_down(spark, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"PushedFilters: \[[^]]*GreaterThan\(amount,",
            plan_of(analytics.registration_cohort_activity),
        )


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_report_shuffle_keys_exclude_free_text_column(spark):
    inputs = Inputs(spark, get_dataset_path("sf0.01"))
    plan = get_physical_plan(
        build_report_entries(inputs.feed, inputs.known_cards, BUSINESS_DATE)
    )
    assert extract_shuffle_keys(plan) and not any(
        "extra_column" in keys for keys in extract_shuffle_keys(plan)
    )


def test_outliers_and_preview_do_not_rescan_ledger(spark, plan_of):
    assert "card_transactions" not in plan_of(analytics.card_amount_outliers)
    preview_df = analytics.preview_transactions(spark, get_dataset_path("sf0.01"))
    assert "FileScan" not in get_physical_plan(preview_df)
    assert (
        preview_df.intersectAll(
            Inputs(spark, get_dataset_path("sf0.01")).ledger
        ).count()
        == 5
    )


def test_undocumented_columns_scan_prunes_other_columns(plan_of):
    assert "ReadSchema: struct<extra_column:string>" in plan_of(
        quality.undocumented_columns
    )


def test_percentile_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(amount,",
        plan_of(analytics.above_percentile),
    )


def test_top_customers_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(analytics.top_customers_by_segment)
    )


def test_late_transactions_plan_has_no_window_or_sort(plan_of):
    assert not re.search("Window|Sort ", plan_of(analytics.late_transactions))


def test_ordered_reports_sort_nulls_last(spark, awkward_dir):
    segments = [
        row["segment"]
        for row in analytics.customers_by_segment(spark, awkward_dir).collect()
    ]
    assert segments == [*sorted(segments[:-1]), None]
    amounts = [
        row["amount"]
        for row in analytics.transactions_by_amount(spark, awkward_dir).collect()
    ]
    assert amounts == sorted(
        amounts, key=lambda amount: (amount is None, -(amount or 0))
    )
