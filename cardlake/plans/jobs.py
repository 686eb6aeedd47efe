"""Entry points for the batch jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlake.defaults import BUSINESS_DATE
from cardlake.plans import stages
from cardlake.plans.daily_batch import DailyBatch, row_counts
from cardlake.quality.cleaning import cleaning_yield
from cardlake.sources.inputs import Inputs
from cardlake.sources.scratch import resolve_output_folder


def analytics_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Write the input previews, the six standard reports and the card master; return their row counts."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    outputs = stages.build_preview_stage(inputs, folder) | stages.build_analytics_stage(
        inputs, folder, as_of
    )
    stages.run_stage(spark, outputs)
    return row_counts(spark, outputs)


def data_quality_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Write the data quality report and the cleaned feed; return the counts of rows read and retained."""
    inputs = Inputs(spark, data_dir)
    outputs = stages.build_quality_stage(
        inputs, resolve_output_folder(spark, output_dir), as_of
    )
    stages.run_stage(spark, outputs)
    return cleaning_yield(inputs.feed, outputs["clean_transactions"].read())


def full_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Run the analytics, quality and load stages, resuming any incomplete run; return the output row counts.

    The load runs in a second batch instance that relies only on the state persisted by the first. A scheduler
    can require approval of the quality report between the two.
    """
    folder = resolve_output_folder(spark, output_dir)
    DailyBatch(spark, data_dir, folder, as_of).run(stop_after="quality")
    resumed_batch = DailyBatch(spark, data_dir, folder, as_of)
    resumed_batch.run()
    return resumed_batch.row_counts()
