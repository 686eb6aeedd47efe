"""Resumable daily batch with analytics, quality and load stages."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from cardlake.plans.stages import (
    Stage,
    build_analytics_stage,
    build_load_stage,
    build_quality_stage,
    run_stage,
    run_concurrently,
)
from cardlake.schemas import DATE, STRING, schema
from cardlake.sources.inputs import Inputs
from cardlake.sources.tables import StoredTable

log = logging.getLogger(__name__)


class DailyBatch:
    """Batch pipeline for one business date and output folder.

    All inputs are opened and their columns validated before anything is written. A progress table in the
    folder tracks the completed stages of the latest run, so another process can resume it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str, as_of: date):
        inputs = Inputs(spark, data_dir)
        self.spark = spark
        self.as_of = as_of
        self.stages = {
            "analytics": build_analytics_stage(inputs, folder, as_of),
            "quality": build_quality_stage(inputs, folder, as_of),
            "load": build_load_stage(spark, folder),
        }
        self._progress = StoredTable(
            spark, f"{folder}/batch_progress", schema(as_of=DATE, stage=STRING)
        )

    def finished_stages(self) -> list[str]:
        """Return the stages completed by the latest run, if that run was for this business date."""
        return [
            row["stage"]
            for row in self._progress.read()
            .filter(col("as_of") == self.as_of)
            .collect()
        ]

    def run(self, stop_after: str | None = None) -> None:
        """Resume an incomplete run for this date from its first pending stage, or start a new run."""
        if stop_after is not None and stop_after not in self.stages:
            raise ValueError(f"the stages are {', '.join(self.stages)}")
        finished = self.finished_stages()
        if len(finished) in (0, len(self.stages)):
            finished = []
            if self._progress.exists():
                self._record(finished)
        for name, stage in self.stages.items():
            if name in finished:
                log.info("batch of %s: stage %s is already done", self.as_of, name)
            else:
                log.info("batch of %s: running stage %s", self.as_of, name)
                run_stage(self.spark, stage)
                finished.append(name)
                self._record(finished)
            if name == stop_after:
                break

    def row_counts(self) -> DataFrame:
        """Read back every output and return its ``stage``, ``output_name`` and ``row_count``."""
        count_dfs = [
            row_counts(self.spark, stage).select(lit(name).alias("stage"), "*")
            for name, stage in self.stages.items()
        ]
        return reduce(DataFrame.union, count_dfs)

    def _record(self, finished: list[str]) -> None:
        stage_col = explode(lit(finished).cast("array<string>")).alias("stage")
        self._progress.replace(
            self.spark.range(0, 1, 1, 1).select(
                lit(self.as_of).alias("as_of"), stage_col
            )
        )


def row_counts(spark: SparkSession, stage: Stage) -> DataFrame:
    """Read back each output of a stage and return its ``output_name`` and ``row_count``."""
    output_dfs = run_concurrently(spark, (output.read for output in stage.values()))
    row_count = count("*").alias("row_count")
    count_dfs = [
        df.agg(lit(name).alias("output_name"), row_count)
        for name, df in zip(stage, output_dfs)
    ]
    return reduce(DataFrame.union, count_dfs)
