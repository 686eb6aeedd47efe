"""Tests for the persisted master table: partition layout and handling of late or duplicate updates."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cardlake.integration import jobs, sql
from cardlake.integration.changes import CurrentMaster
from cardlake.sources.publishing import get_published_folder
from tests.support import assert_matches_sql, get_part_file_mtimes


def test_reload_overwrites_master_with_new_load_date_partition(
    spark, awkward_dir, tmp_path
):
    row_count = jobs.cards_financial_master(spark, awkward_dir, str(tmp_path)).count()
    reloaded_at = datetime(2026, 7, 1, 23, 30)
    reloaded_df = jobs.cards_financial_master(
        spark, awkward_dir, str(tmp_path), loaded_at=reloaded_at
    )

    assert reloaded_df.groupBy("load_date", "load_timestamp").count().collect() == [
        (reloaded_at.date(), reloaded_at, row_count)
    ]
    table_path = Path(get_published_folder(spark, f"{tmp_path}/cards_financial_master"))
    assert [partition.name for partition in table_path.glob("load_date=*")] == [
        "load_date=2026-07-01"
    ]


def test_incremental_upsert_does_not_rewrite_up_to_date_master(
    spark, awkward_dir, tmp_path
):
    jobs.master_upsert(spark, awkward_dir, str(tmp_path), rebuild=False, loads=1)
    mtimes_before = get_part_file_mtimes(tmp_path)
    rerun_df = jobs.master_upsert(spark, awkward_dir, str(tmp_path), rebuild=False)
    assert get_part_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(rerun_df, sql.MASTER_UPSERT, awkward_dir)


def test_master_snapshot_cuts_off_before_next_midnight(spark, awkward_dir):
    snapshot_df = jobs.master_as_of(spark, awkward_dir, as_of=date(2026, 6, 15))
    assert_matches_sql(
        snapshot_df, sql.build_master_snapshot_query("2026-06-16"), awkward_dir
    )


def test_master_snapshot_rejects_date_before_extracts(spark, awkward_dir):
    with pytest.raises(ValueError, match="before the extracts"):
        jobs.master_as_of(spark, awkward_dir, as_of=date(2025, 12, 30))


def test_applying_updates_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    master = CurrentMaster(spark, str(tmp_path), awkward.codes, awkward.tariffs)
    master.load_extracts(awkward.processor_cards)
    is_recent = col("changed_at") >= "2026-06-16"
    for batch_df in (
        awkward.notices.filter(is_recent),
        awkward.notices.filter(~is_recent),
    ):
        master.apply(batch_df)
    mtimes_before = get_part_file_mtimes(tmp_path)
    master.apply(awkward.notices)

    assert get_part_file_mtimes(tmp_path) == mtimes_before
    columns = [
        "processor",
        "card_id",
        "customer_id",
        "card_type",
        "status",
        "monthly_total_cost",
        "update_id",
    ]
    assert_matches_sql(
        master.read().select(*columns), sql.MASTER_UPSERT, awkward.folder
    )
