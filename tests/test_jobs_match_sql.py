"""Check that every job with a reference SQL query matches DuckDB's result for that query."""

from importlib import import_module

import pytest

from cardlake.cli import discover_jobs
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    get_dataset_path,
    get_physical_plan,
    run_sql,
    settings,
)

AREAS_WITH_SQL = (
    "plans",
    "analytics",
    "integration",
    "rules",
    "quality",
    "deliveries",
    "warehouse",
)
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)

parametrize_jobs = pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(job, statement, id=name)
        for area in AREAS_WITH_SQL
        for name, job in discover_jobs(area).items()
        if (
            statement := getattr(
                import_module(f"cardlake.{area}.sql"), name.upper(), None
            )
        )
    ],
)


@parametrize_jobs
def test_matches_sql_with_scalable_plan_on_sample_data(spark, job, statement):
    result_df = job(spark, get_dataset_path("sf0.01"))
    assert_matches_sql(result_df, statement, get_dataset_path("sf0.01"))
    assert not [
        node for node in UNSCALABLE_PLAN_NODES if node in get_physical_plan(result_df)
    ]


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_salted_joins_in_non_utc_time_zone(
    spark, awkward_dir, job, statement
):
    assert run_sql(statement, awkward_dir).num_rows > 0
    with settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.session.timeZone": "Pacific/Auckland"}
    ):
        assert_matches_sql(job(spark, awkward_dir), statement, awkward_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job, statement):
    assert_matches_sql(job(spark, empty_dir), statement, empty_dir)
