"""Test delivery file ingestion and repeated, rebatched or interrupted loads. All data is synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from cardlake.defaults import BUSINESS_DATE
from cardlake.deliveries import jobs, sql
from cardlake.deliveries.landing import read_lines
from cardlake.deliveries.loading import QualityGatedLoader, DeliveryUpsertTable
from cardlake.deliveries.parsing import parse_records
from cardlake.schemas import FEED_LINES_SCHEMA
from cardlake.sources.tables import StoredTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    settings,
    stop_at_call,
)


def test_record_parsing_is_strict(spark):
    valid = {
        '"a,""b""",007,-1.50': (7, 'a,"b"', -1.5),
        ' pad\\ ,"NA",': (None, " pad\\ ", None),
        '"",-9223372036854775808,"4"': (-(2**63), None, 4.0),
    }
    malformed = [
        '"open,1,1',
        'mid"dle,1,1',
        '"a"b,1,1',
        "a,1",
        "a,1,1,",
        "a,+1,1",
        "a,1,1e3",
        f"a,{2**63},1",
        " ",
    ]
    lines = ["card_id,tx_id,amount", *valid, "", *malformed]
    records = parse_records(
        create_df(
            spark,
            FEED_LINES_SCHEMA,
            [(1, line_no, line) for line_no, line in enumerate(lines, 1)],
        )
    )
    assert_rows_equal(
        records.select("line", "tx_id", "card_id", "amount", "malformed"),
        [(line, *values, False) for line, values in valid.items()]
        + [(line, *[None] * 3, True) for line in malformed],
    )


def test_line_numbers_are_preserved_across_splits_and_part_files(spark, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"línea {line_no}" for line_no in range(1, 401)
    ]
    (tmp_path / "feed 2026-delivery-17.csv").write_text("\r\n".join(lines))
    (tmp_path / "file_id=18").mkdir()
    for part in range(2):
        (tmp_path / "file_id=18" / f"part-{part}.txt").write_text(
            "\n".join(lines[200 * part :][:200]) + "\n"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = read_lines(spark, [str(tmp_path)]).collect()
    assert_rows_equal(
        actual,
        [
            (file_id, line_no, line)
            for file_id in (17, 18)
            for line_no, line in enumerate(lines, 1)
        ],
    )


def test_jobs_read_raw_files_and_reject_missing_file_id(spark, tmp_path):
    (tmp_path / "deliveries").mkdir()
    (tmp_path / "deliveries" / "3.csv").write_text("tx_id,card_id,Amount,tx_date\n")
    assert_rows_equal(
        jobs.header_drift(spark, str(tmp_path)),
        [(3, "Amount", "undocumented"), (3, "amount", "missing")],
    )
    (tmp_path / "deliveries" / "latest.csv").write_text("tx_id\n")
    with pytest.raises(SparkRuntimeException, match="no file number"):
        jobs.header_drift(spark, str(tmp_path)).collect()


def test_rejects_duplicate_file_ids(spark, tmp_path):
    (tmp_path / "feed-2026-05-17.csv").write_text("tx_id,amount\n1,2\n")
    (tmp_path / "feed-2026-06-17.csv").write_text("amount,tx_id\n3,4\n")
    with pytest.raises(SparkRuntimeException, match="same file number"):
        read_lines(spark, [str(tmp_path)])


def test_gated_load_recovers_from_interruption_and_is_idempotent(
    spark, awkward, tmp_path
):
    loader = QualityGatedLoader(spark, str(tmp_path))
    lines = awkward.feed_lines
    loader.load(lines.filter("file_id = 50"), awkward.known_cards, BUSINESS_DATE)
    with stop_at_call(StoredTable, "replace_partitions", 2), pytest.raises(
        InterruptedError
    ):
        loader.load(lines, awkward.known_cards, BUSINESS_DATE)
    assert loader.summary().filter("accepted AND rows_loaded = 0").count() == 1

    for as_of in (BUSINESS_DATE, date(2020, 1, 1)):
        loader.load(lines, awkward.known_cards, as_of)
        assert_matches_sql(loader.summary(), sql.GATED_DELIVERY_LOAD, awkward.folder)
        assert (
            loader.transactions.read().count() + loader.quarantine.read().count()
            == parse_records(lines).count()
        )
    assert_rows_equal(
        loader.quarantine.read([70]).groupBy("reasons").count(),
        [("refused_file", 8), ("zero_amount", 1)],
    )


def test_upsert_is_independent_of_batching_order_and_interruptions(
    spark, awkward, tmp_path
):
    table = DeliveryUpsertTable(spark, str(tmp_path))
    lines = awkward.feed_lines
    table.merge(lines.filter("file_id IN (10, 60)"))
    with stop_at_call(StoredTable, "replace_partition", 1), pytest.raises(
        InterruptedError
    ):
        table.merge(lines)
    for batch_df in (lines.filter("file_id != 60"), lines.filter("file_id = 0")):
        table.merge(batch_df)

    assert_matches_sql(table.transactions.read(), sql.MERGE_DELIVERIES, awkward.folder)
    null_key_df = parse_records(lines).filter(col("tx_id").isNull())
    assert_rows_equal(
        table.quarantine.read().select(*lines.columns),
        null_key_df.select(*lines.columns),
    )
