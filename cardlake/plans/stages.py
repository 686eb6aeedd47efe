"""Stages of the daily batch. Each writes its outputs by name, overwriting previous results."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardlake.analytics import reports
from cardlake.functions.dates import start_of_day
from cardlake.integration.master import financial_master, get_master_table
from cardlake.quality.cleaning import filter_clean_rows
from cardlake.quality.report import read_report, build_report_entries, write_report
from cardlake.schemas import CLEAN_FEED_SCHEMA
from cardlake.sources.inputs import Inputs
from cardlake.sources.scratch import temporary_steps
from cardlake.sources.tables import read_table, store
from cardlake.sources.text_files import read_written_csv, write_csv
from cardlake.warehouse.typed_load import loaded_transactions


@dataclass(frozen=True)
class StageOutput:
    """Callables that write one stage output and read it back."""

    write: Callable[[], object]
    read: Callable[[], DataFrame]


Stage = dict[str, StageOutput]


def build_preview_stage(inputs: Inputs, folder: str) -> Stage:
    """Build the stage that writes a few preview rows from each of the issuer's tables."""
    tables = {
        "customers": inputs.customers,
        "cards": inputs.cards,
        "card_transactions": inputs.ledger,
    }
    previews = {
        f"preview_{name}": partial(reports.preview, table)
        for name, table in tables.items()
    }
    return _build_table_outputs(inputs.spark, folder, previews)


def build_analytics_stage(inputs: Inputs, folder: str, as_of: date) -> Stage:
    """Build the stage that writes the six standard reports and the card master."""
    ledger = inputs.ledger
    cards = inputs.cards
    customers = inputs.customers
    standard_reports = {
        "customers_by_segment": partial(reports.customers_by_segment, customers),
        "volume_by_card_type": partial(reports.volume_by_card_type, ledger, cards),
        "blocked_card_holders": partial(reports.card_holders, customers, cards),
        "avg_amount_by_customer": partial(
            reports.mean_amount_by_name, ledger, cards, customers
        ),
        "above_percentile": partial(reports.above_percentile, ledger),
        "orphan_transactions": partial(reports.orphan_transactions, ledger, cards),
    }
    master_table = get_master_table(inputs.spark, f"{folder}/cards_financial_master")
    build_master = partial(
        financial_master,
        inputs.processor_cards,
        inputs.codes,
        inputs.tariffs,
        start_of_day(as_of),
    )
    return {
        **_build_table_outputs(inputs.spark, folder, standard_reports),
        "cards_financial_master": StageOutput(
            lambda: master_table.replace(build_master()), master_table.read
        ),
    }


def build_quality_stage(inputs: Inputs, folder: str, as_of: date) -> Stage:
    """Build the stage that writes the quality report (JSON) and the cleaned feed (CSV) as of the same date."""
    spark = inputs.spark
    validation_args = (inputs.feed, inputs.known_cards, as_of)
    report_path = f"{folder}/quality_report"
    clean_path = f"{folder}/clean_transactions"
    return {
        "quality_report": StageOutput(
            write=lambda: write_report(
                build_report_entries(*validation_args), report_path
            ),
            read=lambda: read_report(spark, report_path),
        ),
        "clean_transactions": StageOutput(
            write=lambda: write_csv(filter_clean_rows(*validation_args), clean_path),
            read=lambda: read_written_csv(spark, clean_path, CLEAN_FEED_SCHEMA),
        ),
    }


def build_load_stage(spark: SparkSession, folder: str) -> Stage:
    """Build the stage that loads the typed table from the quality stage's CSV output in ``folder``."""
    table = loaded_transactions(spark, folder)
    read_clean_csv = partial(
        read_written_csv, spark, f"{folder}/clean_transactions", table.schema
    )
    return {
        "loaded_transactions": StageOutput(
            lambda: table.replace(read_clean_csv()), table.read
        )
    }


def run_stage(spark: SparkSession, stage: Stage) -> None:
    """Write all outputs of a stage. They are independent, so the writes run concurrently."""

    def write_output(output: StageOutput) -> None:
        with temporary_steps(spark):
            output.write()

    run_concurrently(
        spark, (partial(write_output, output) for output in stage.values())
    )


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], object]]
) -> list:
    """Run the tasks' Spark jobs concurrently from a thread pool and return the results; raise if any task fails."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def _build_table_outputs(
    spark: SparkSession, folder: str, builders: dict[str, Callable[[], DataFrame]]
) -> Stage:
    def build_output(path: str, builder: Callable[[], DataFrame]) -> StageOutput:
        return StageOutput(
            lambda: store(builder(), path), lambda: read_table(spark, path)
        )

    return {
        name: build_output(f"{folder}/{name}", builder)
        for name, builder in builders.items()
    }
