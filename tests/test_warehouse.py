"""Tests for the on-disk output of warehouse loads, including reruns and rejected loads."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cardlake.analytics.enrichment import enrich_transactions, held_cards
from cardlake.analytics.kpis import compute_daily_kpis
from cardlake.defaults import BUSINESS_DATE
from cardlake.sources.publishing import get_published_folder
from cardlake.sources.tables import StoredTable, read_table
from cardlake.warehouse import jobs, retention, sql, typed_load, wide_table
from cardlake.warehouse.kpi_summary import KpiSummary
from tests.awkward_data import write_tables
from tests.support import (
    arrow_to_rows,
    assert_matches_sql,
    assert_rows_equal,
    get_part_file_mtimes,
    get_physical_plan,
    stop_at_call,
)

CSV_HEADER = "tx_id,card_id,amount,tx_date\n"


def get_other_partition_mtimes(folder: Path, excluded_dates: set) -> dict[str, int]:
    return {
        name: mtime
        for name, mtime in get_part_file_mtimes(folder).items()
        if not any(f"={day}/" in name for day in excluded_dates)
    }


# The malformed files in this test are synthetic.
@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        ("tx_id,card_id,amount\n2,A2,1.0\n", "lacks the column"),
        (CSV_HEADER + "2,A2,$1,2026-01-01\n", "column amount"),
        *(
            (CSV_HEADER + f"2,A2,{literal},2026-01-01\n", "column amount")
            for literal in ("12d", "5F", "0x1p3")
        ),
        (CSV_HEADER + "2,A2,1.0,2026-02-30\n", "column tx_date"),
        (CSV_HEADER + "2,A2\n", "MALFORMED"),
    ],
)
def test_rejected_load_preserves_existing_table(spark, tmp_path, faulty, complaint):
    table = typed_load.loaded_transactions(spark, str(tmp_path))
    (tmp_path / "good.csv").write_text(CSV_HEADER + "1,A1,2.5,2026-06-17\n")
    (tmp_path / "faulty.csv").write_text(faulty)
    for _ in range(2):
        assert (
            typed_load.load_csv(table, f"{tmp_path}/good.csv").first()["rows_loaded"]
            == 1
        )
    with pytest.raises(Exception, match=complaint):
        typed_load.load_csv(table, f"{tmp_path}/faulty.csv")
    assert_rows_equal(table.read(), [(1, "A1", 2.5, BUSINESS_DATE)])


def test_quality_gate_loads_only_when_all_checks_pass(spark, awkward_dir, tmp_path):
    table = typed_load.loaded_transactions(spark, str(tmp_path))
    assert not jobs.quality_gate(spark, awkward_dir, str(tmp_path)).first()[
        "load_allowed"
    ]
    assert not table.exists()

    assert jobs.quality_gate(spark, awkward_dir, str(tmp_path), max_share=1).first()[
        "load_allowed"
    ]
    assert (
        table.read().count()
        == jobs.typed_table_load(spark, awkward_dir).first()["rows_loaded"]
    )

    mtimes_before = get_part_file_mtimes(table.path)
    with pytest.raises(ValueError, match="card_ids_invalidos"):
        jobs.quality_gate(spark, awkward_dir, str(tmp_path), strict=True)
    assert get_part_file_mtimes(table.path) == mtimes_before
    assert (
        read_table(spark, f"{tmp_path}/gate_verdicts")
        .filter("NOT load_allowed")
        .count()
        == 8
    )


def test_wide_table_is_sorted_within_partitions_and_pruned_on_read(
    spark, awkward_dir, tmp_path
):
    first_run_rows = jobs.partitioned_clustered_write(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert_rows_equal(
        jobs.partitioned_clustered_write(spark, awkward_dir, str(tmp_path)),
        first_run_rows,
    )
    table = wide_table.get_wide_table(spark, f"{tmp_path}/wide_transactions")
    for part_file in Path(get_published_folder(spark, table.path)).glob(
        "tx_date=*/part-*"
    ):
        clustering_keys = arrow_to_rows(
            pq.ParquetFile(part_file).read(["segment", "card_type"])
        )
        assert clustering_keys == sorted(
            clustering_keys,
            key=lambda pair: [(value is not None, value) for value in pair],
        )

    march_df = wide_table.read_date_range(
        table, date(2026, 3, 1), date(2026, 3, 31)
    ).select("amount")
    assert march_df.inputFiles() and all(
        "tx_date=2026-03-" in path for path in march_df.inputFiles()
    )
    assert "ReadSchema: struct<amount:double>" in get_physical_plan(march_df)


def test_add_transactions_only_appends_files_to_affected_partitions(
    spark, awkward, tmp_path
):
    table = wide_table.get_wide_table(spark, str(tmp_path))
    late_date = date(2026, 3, 1)
    is_late = col("tx_date").eqNullSafe(late_date) & (col("tx_id") % 2 == 0)
    held_cards_df = held_cards(awkward.cards, awkward.customers)
    wide_table.add_transactions(table, awkward.ledger.filter(~is_late), held_cards_df)
    mtimes_before = get_part_file_mtimes(tmp_path)

    wide_table.add_transactions(table, awkward.ledger, held_cards_df)
    mtimes_after = get_part_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert all(
        f"={late_date}/" in name for name in mtimes_after.keys() - mtimes_before.keys()
    )
    assert_rows_equal(
        table.read(),
        enrich_transactions(
            awkward.ledger, awkward.cards, awkward.customers
        ).distinct(),
    )

    wide_table.add_transactions(table, awkward.ledger, held_cards_df)
    assert get_part_file_mtimes(tmp_path) == mtimes_after


def test_refresh_overwrites_target_partitions_and_drops_empty_ones(
    spark, awkward, tmp_path
):
    summary = KpiSummary(spark, str(tmp_path), awkward.cards, awkward.customers)
    summary.build(awkward.ledger)
    deleted_date = date(2026, 3, 1)
    updated_date = date(2026, 3, 31)
    other_mtimes = get_other_partition_mtimes(tmp_path, {deleted_date, updated_date})

    tx_date = col("tx_date")
    corrected_df = awkward.ledger.filter(
        ~tx_date.eqNullSafe(deleted_date)
        & (~tx_date.eqNullSafe(updated_date) | (col("tx_id") % 2 == 0))
    )
    expected_df = compute_daily_kpis(
        enrich_transactions(corrected_df, awkward.cards, awkward.customers)
    )
    for _ in range(2):
        summary.refresh(corrected_df, [deleted_date, updated_date])
        stored_df = summary.table.read()
        assert_rows_equal(stored_df.drop("refreshed"), expected_df)
        assert_rows_equal(
            stored_df.filter("refreshed").select(tx_date).distinct(), [(updated_date,)]
        )
        assert (
            get_other_partition_mtimes(tmp_path, {deleted_date, updated_date})
            == other_mtimes
        )


def test_retention_deletes_only_expired_partitions_and_their_files(
    spark, awkward, tmp_path
):
    spark.sql(f"CREATE DATABASE retention_test LOCATION '{tmp_path}'")
    retention.create_daily_table(awkward.ledger, "retention_test.ledger")
    expired_date = date(2025, 6, 16)
    retained_mtimes = get_other_partition_mtimes(tmp_path, {expired_date})
    assert retained_mtimes != get_part_file_mtimes(tmp_path)

    assert retention.drop_expired_partitions(
        spark, "retention_test.ledger", 365, BUSINESS_DATE
    ) == [expired_date]
    assert (
        retention.drop_expired_partitions(
            spark, "retention_test.ledger", 365, BUSINESS_DATE
        )
        == []
    )
    assert get_part_file_mtimes(tmp_path) == retained_mtimes


def test_maintenance_expires_partitions_of_existing_tables_in_place(
    spark, awkward_dir, tmp_path
):
    jobs.partitioned_clustered_write(spark, awkward_dir, str(tmp_path))
    jobs.refresh_kpi_summary(spark, awkward_dir, str(tmp_path))
    expired_date = date(2025, 6, 16)
    table_paths = (f"{tmp_path}/wide_transactions", f"{tmp_path}/kpi_summary")
    mtimes_before = get_part_file_mtimes(tmp_path)
    retained_mtimes = get_other_partition_mtimes(tmp_path, {expired_date})

    report_df = jobs.warehouse_maintenance_run(
        spark.newSession(), awkward_dir, *table_paths, add_load=False
    )
    assert_rows_equal(
        report_df.filter("rows_before != rows_after").select("tx_date", "summary_rows"),
        [(expired_date, 0)],
    )
    mtimes_after = get_part_file_mtimes(tmp_path)
    assert (
        dict(mtimes_after.items() & mtimes_before.items())
        == retained_mtimes
        != mtimes_before
    )
    jobs.warehouse_maintenance_run(spark, awkward_dir, *table_paths, add_load=False)
    assert get_part_file_mtimes(tmp_path) == mtimes_after


@pytest.mark.parametrize(
    ("step", "call"), [("replace_partitions", 1), ("replace_partition", 2)]
)
def test_maintenance_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, step, call
):
    table_paths = (f"{tmp_path}/wide", f"{tmp_path}/summary")
    with stop_at_call(StoredTable, step, call), pytest.raises(InterruptedError):
        jobs.warehouse_maintenance_run(spark, awkward_dir, *table_paths)
    report_df = jobs.warehouse_maintenance_run(spark, awkward_dir, *table_paths).drop(
        "rows_before"
    )
    assert_matches_sql(
        report_df,
        f"SELECT * EXCLUDE (rows_before) FROM ({sql.WAREHOUSE_MAINTENANCE_RUN})",
        awkward_dir,
    )
    mtimes_before_rerun = get_part_file_mtimes(tmp_path)
    jobs.warehouse_maintenance_run(
        spark, awkward_dir, *table_paths, load_dir=awkward_dir
    )
    assert get_part_file_mtimes(tmp_path) == mtimes_before_rerun


def test_refresh_and_retention_handle_pre_gregorian_dates(spark, tmp_path):
    gregorian_gap_date = date(1582, 10, 10)
    rows_by_table = {
        "customers": [(1, "Ana", "Gold", None)],
        "cards": [(1, 1, "Norte", "Active")],
        "card_transactions": [
            (1, 1, 5.0, BUSINESS_DATE),
            (2, 1, 5.0, date(226, 6, 17)),
            (3, 1, 5.0, gregorian_gap_date),
        ],
    }
    data_dir = write_tables(tmp_path, rows_by_table)
    assert_matches_sql(
        jobs.refresh_kpi_summary(spark, data_dir), sql.REFRESH_KPI_SUMMARY, data_dir
    )
    assert_matches_sql(
        jobs.expire_partitions(spark, data_dir), sql.EXPIRE_PARTITIONS, data_dir
    )


def test_pseudonymized_export_has_header_and_no_customer_names(
    spark, awkward_dir, tmp_path
):
    jobs.pseudonymized_export(spark, awkward_dir, str(tmp_path))
    contents = [
        part_file.read_text()
        for part_file in (tmp_path / "pseudonymized_export").rglob("part-*")
    ]
    assert contents and all(
        text.startswith("customer_alias,card_no,segment,card_type,amount,tx_date\n")
        for text in contents
    )
    assert not any("Ana" in text for text in contents)
