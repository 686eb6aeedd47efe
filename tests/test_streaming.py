"""Tests that streaming output matches batch output regardless of arrival order and after crash recovery."""

from contextlib import nullcontext
from datetime import date, datetime
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from cardlake.analytics.enrichment import enrich_transactions
from cardlake.analytics.kpis import compute_daily_kpis
from cardlake.defaults import BUSINESS_DATE
from cardlake.deliveries.parsing import parse_records
from cardlake.quality import checks, cleaning
from cardlake.schemas import CARD_NOTICES_SCHEMA, DELIVERED_FEED_SCHEMA
from cardlake.streaming import jobs
from cardlake.streaming.base import BATCH_ID_COLUMN, Stream
from cardlake.streaming.cards import CardStateStream
from cardlake.streaming.deliveries import CsvDeliveryStream
from cardlake.streaming.feed import (
    CleanTransactionStream,
    HighUsageAlertStream,
    QualityCountStream,
)
from cardlake.streaming.ledger import DailyKpiStream, EnrichedTransactionStream
from tests.support import assert_rows_equal, create_df


def inject_failure_before_commit(stream: Stream, at_batch: int) -> None:
    """Fail once after a micro-batch is written but before Spark commits it, so that it is replayed on restart."""
    write_batch = stream.write_batch
    pending_failures = {at_batch}

    def write_and_crash(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        if batch_id in pending_failures:
            pending_failures.clear()
            raise InterruptedError

    stream.write_batch = write_and_crash


def run_with_crash_recovery(
    stream: Stream, landing_dir: str, files_per_batch: int = 1
) -> DataFrame:
    inject_failure_before_commit(stream, at_batch=1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        stream.catch_up(landing_dir, files_per_batch)
    return stream.catch_up(landing_dir, files_per_batch)


def write_landing_files(spark, schema, rows: list[tuple], landing_dir: Path) -> str:
    create_df(spark, schema, rows).coalesce(1).write.parquet(str(landing_dir), "append")
    return str(landing_dir)


def test_cleaning_matches_batch(awkward, tmp_path):
    stream = CleanTransactionStream(awkward, str(tmp_path))
    cleaning_args = (awkward.feed, awkward.known_cards, BUSINESS_DATE)
    clean_df = run_with_crash_recovery(
        stream, f"{awkward.folder}/transactions_anomalies.parquet"
    )
    assert_rows_equal(clean_df, cleaning.filter_clean_rows(*cleaning_args))
    assert_rows_equal(
        stream.quarantine.read().drop(BATCH_ID_COLUMN),
        cleaning.rejected_rows(*cleaning_args),
    )


def test_quality_counts_match_batch(awkward, tmp_path):
    stream = QualityCountStream(awkward, str(tmp_path))
    assert [row["observed"] for row in stream.result().collect()] == [0] * 9
    counts_df = run_with_crash_recovery(
        stream, f"{awkward.folder}/transactions_anomalies.parquet"
    )
    assert_rows_equal(
        counts_df, checks.check_counts(awkward.feed, awkward.known_cards, BUSINESS_DATE)
    )


def test_duplicate_detection_normalizes_negative_zero_and_nan(
    spark, awkward_dir, tmp_path
):
    for batch_id, amounts in enumerate([(0.0, None), (-0.0, float("nan"))]):
        rows = [(1, "A1", amount, None, None) for amount in amounts]
        landing_dir = write_landing_files(
            spark, DELIVERED_FEED_SCHEMA, rows, tmp_path / "in"
        )
        counts = dict(
            jobs.stream_quality_counts(
                spark, awkward_dir, landing_dir, f"{tmp_path}/out"
            ).collect()
        )
        assert (counts["rows_read"], counts["duplicados"]) == (
            2 + 2 * batch_id,
            2 * batch_id,
        )


def test_wide_table_matches_batch(awkward, tmp_path):
    stream = EnrichedTransactionStream(awkward, str(tmp_path))
    wide_df = run_with_crash_recovery(
        stream, f"{awkward.folder}/card_transactions.parquet"
    )
    assert_rows_equal(
        wide_df,
        enrich_transactions(
            awkward.ledger, awkward.cards, awkward.customers
        ).distinct(),
    )
    assert_rows_equal(
        stream.unmatched(),
        awkward.ledger.distinct().join(wide_df, "tx_id", "left_anti"),
    )


def test_daily_kpis_match_batch(awkward, tmp_path):
    summary_df = run_with_crash_recovery(
        DailyKpiStream(awkward, str(tmp_path)),
        f"{awkward.folder}/card_transactions.parquet",
    )
    assert_rows_equal(
        summary_df,
        compute_daily_kpis(
            enrich_transactions(awkward.ledger, awkward.cards, awkward.customers)
        ),
    )


def test_alert_is_emitted_once_by_batch_that_crosses_threshold(
    spark, awkward, tmp_path
):
    stream = HighUsageAlertStream(awkward, f"{tmp_path}/out")
    inject_failure_before_commit(stream, at_batch=1)
    for batch_id, tx_count in enumerate([20, 1, 30]):
        rows = [
            (1, card_id, 1.0, "2026-01-31", None) for card_id in ("A1", "UNLISTED")
        ] * tx_count
        landing_dir = write_landing_files(
            spark,
            DELIVERED_FEED_SCHEMA,
            [*rows, (2, "A1", -1.0, "2026-01-31", None)],
            tmp_path / "in",
        )
        with pytest.raises(StreamingQueryException) if batch_id == 1 else nullcontext():
            stream.catch_up(landing_dir)
    assert_rows_equal(stream.alerts.read(), [("A1", date(2026, 1, 1), 1)])
    assert_rows_equal(
        spark.read.format("statestore")
        .load(f"{stream.folder}/checkpoint")
        .select("key.card_id"),
        [("A1",)],
    )


def test_card_state_uses_event_time_not_arrival_order(spark, awkward, tmp_path):
    def apply_update_and_get_customer_ids(
        update_id: int, day: int, removed: bool
    ) -> list[int]:
        update = (
            update_id,
            "A",
            "A1",
            day,
            None,
            None,
            None,
            removed,
            datetime(2026, 1, day),
        )
        landing_dir = write_landing_files(
            spark, CARD_NOTICES_SCHEMA, [update], tmp_path / "in"
        )
        cards_df = jobs.stream_card_state(
            spark, awkward.folder, landing_dir, f"{tmp_path}/out"
        )
        return [row["customer_id"] for row in cards_df.collect()]

    assert apply_update_and_get_customer_ids(1, day=5, removed=False) == [5]
    assert apply_update_and_get_customer_ids(2, day=7, removed=True) == []
    assert apply_update_and_get_customer_ids(3, day=6, removed=False) == []
    assert apply_update_and_get_customer_ids(4, day=8, removed=False) == [8]


def test_card_state_reflects_latest_update_per_card(awkward, tmp_path):
    cards_df = run_with_crash_recovery(
        CardStateStream(awkward, str(tmp_path)),
        f"{awkward.folder}/processor_card_updates.parquet",
    )
    sorted_updates = (
        awkward.notices.dropna(subset=["changed_at"])
        .orderBy("changed_at", "update_id")
        .collect()
    )
    latest_by_card = {(row["processor"], row["card_id"]): row for row in sorted_updates}
    assert_rows_equal(
        cards_df,
        [
            tuple(row[name] for name in cards_df.columns)
            for row in latest_by_card.values()
            if not row["removed"]
        ],
    )


def test_csv_deliveries_match_batch(awkward, tmp_path):
    sorted_rows = awkward.feed_lines.orderBy("file_id", "line_no").collect()
    for file_id, rows in groupby(sorted_rows, key=lambda row: row["file_id"]):
        lines = [row["line"] + "\n" for row in rows]
        part_files = {
            f"file_id={file_id}/part-{n}.csv": lines[50 * n :][:50] for n in range(5)
        }
        for name, file_lines in (
            part_files
            if len(lines) > 200
            else {f"sent today/feed-{file_id}.csv": lines}
        ).items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_text("".join(file_lines))

    stream = CsvDeliveryStream(awkward, f"{tmp_path}/out")
    records_df = parse_records(awkward.feed_lines)
    summary_df = run_with_crash_recovery(stream, f"{tmp_path}/in", files_per_batch=3)
    expected_df = records_df.groupBy("file_id").agg(
        count_if(~col("malformed")), count_if("malformed"), F.sum("amount")
    )
    assert_rows_equal(summary_df, [*expected_df.collect(), (40, 0, 0, None)])
    assert_rows_equal(
        stream.quarantine.read().drop(BATCH_ID_COLUMN),
        records_df.filter("malformed").select("file_id", "line_no", "line"),
    )


def test_duplicate_file_id_fails_stream(awkward, tmp_path):
    stream = CsvDeliveryStream(awkward, f"{tmp_path}/out")
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    (landing_dir / "feed-2026-05-17.csv").write_text("tx_id,amount\n1,2\n")
    assert_rows_equal(stream.catch_up(str(landing_dir)), [(17, 1, 0, 2.0)])
    (landing_dir / "feed-2026-06-17.csv").write_text("amount,tx_id\n3,4\n")
    with pytest.raises(StreamingQueryException, match="same file number"):
        stream.catch_up(str(landing_dir))
