"""Tests for reading inputs and writing outputs. The malformed files in these tests are synthetic."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from cardlake.integration.master import price_cards
from cardlake.plans.jobs import data_quality_run
from cardlake.plans.sql import DATA_QUALITY_RUN
from cardlake.schemas import BIGINT, CLEAN_FEED_SCHEMA, DATE, schema
from cardlake.session import setting
from cardlake.sources.conform import conform_to_schema
from cardlake.sources.inputs import Inputs
from cardlake.sources.publishing import get_published_folder
from cardlake.sources.scratch import materialize, get_checkpoint_folder, temporary_steps
from cardlake.sources.tables import StoredTable, read_table, store
from cardlake.sources.text_files import (
    COMMON_NULL_TOKENS,
    read_csv,
    write_csv,
    write_json,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_part_file_mtimes,
    get_dataset_path,
    create_df,
    read_published_lines,
    settings,
)

DAILY_SCHEMA = schema(day=DATE, n=BIGINT)
MONDAY = date(2026, 6, 15)
TUESDAY = date(2026, 6, 16)


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_text_outputs_round_trip_and_overwrite_previous_version(spark, tmp_path, write):
    texts = [
        None,
        "",
        " pad ",
        "a,b",
        'say "hi"',
        '""',
        "back\\",
        "a\nb",
        "a\r\nb",
        "NA",
        "#1",
        "ñ ✓",
        "\uffff",
    ]
    rows = [
        (n, text, n / 3 * 10.0 ** (3 * n - 9), date(1 + 800 * n, 2, 28))
        for n, text in enumerate(texts)
    ]
    rows += [(None, None, None, None), (0, "x", float("-inf"), None)]
    write(
        create_df(spark, CLEAN_FEED_SCHEMA, rows[:2]).repartition(2), f"{tmp_path}/out"
    )
    assert sorted(
        write(create_df(spark, CLEAN_FEED_SCHEMA, rows), f"{tmp_path}/out").collect(),
        key=str,
    ) == sorted(create_df(spark, CLEAN_FEED_SCHEMA, rows).collect(), key=str)


def test_read_csv_resolves_columns_by_name_with_optional_null_tokens(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text("amount,odd.name,tx_date,card_id,tx_id\n4,x,2026-06-15,NA,7\n")
    assert_rows_equal(
        read_csv(spark, str(path), CLEAN_FEED_SCHEMA), [(7, "NA", 4.0, MONDAY)]
    )
    assert_rows_equal(
        read_csv(spark, str(path), CLEAN_FEED_SCHEMA, COMMON_NULL_TOKENS, True),
        [(7, None, 4.0, MONDAY, "x")],
    )


@pytest.mark.parametrize(
    "note",
    ["one, line", "two\nlines", 'a\r\n\n""b""\n' + "longer than a split\n" * 120],
)
def test_read_csv_splits_input_even_with_multiline_records(spark, tmp_path, note):
    path = tmp_path / "large.csv"
    notes = [note if n % 60 == 1 else f"plain {n}" for n in range(300)]
    path.write_text(
        "n,note\n" + "".join(f'{n},"{text}"\n' for n, text in enumerate(notes)),
        newline="",
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, small_split_conf):
        df = read_csv(spark, str(path))
    assert_rows_equal(
        df, [(n, text.replace('""', '"')) for n, text in enumerate(notes)]
    )
    assert len(df.inputFiles()) > 3


@pytest.mark.parametrize("split_bytes", ["9", "1m"])
@pytest.mark.parametrize(
    "text",
    [
        "n,s\n1,Blocked\r\n2,\r\n",
        "n,s\r\n1,Blocked\n2,",
        '\ufeff"n",s\n1,Blocked\n   \n\n2,\n',
    ],
)
def test_read_csv_handles_line_endings_and_blank_lines_at_any_split_size(
    spark, tmp_path, text, split_bytes
):
    (tmp_path / "cards.csv").write_text(text, newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(
            read_csv(spark, f"{tmp_path}/cards.csv").select("n", "s"),
            [(1, "Blocked"), (2, None)],
        )


@pytest.mark.parametrize(
    ("other", "complaint"), [("b,a\n1,2\n", "same one"), ('a,b\n1,"open\n', "quoting")]
)
def test_read_csv_rejects_mismatched_headers_and_unclosed_quotes(
    spark, tmp_path, other, complaint
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(other)
    with pytest.raises(ValueError, match=complaint):
        read_csv(spark, str(tmp_path))


def test_quality_report_from_split_csv_matches_parquet(spark, tmp_path):
    for table in ("transactions_anomalies", "cards_processor_a", "cards_processor_b"):
        duckdb.read_parquet(f"{get_dataset_path('sf0.01')}/{table}.parquet").write_csv(
            f"{tmp_path}/{table}.csv"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert_matches_sql(
            data_quality_run(spark, str(tmp_path)),
            DATA_QUALITY_RUN,
            get_dataset_path("sf0.01"),
        )


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_failed_text_write_preserves_previous_version(spark, tmp_path, write):
    previous_df = write(spark.range(3), str(tmp_path))
    lines = read_published_lines(spark, tmp_path)
    with pytest.raises(SparkRuntimeException):
        write(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), str(tmp_path)
        )
    assert previous_df.count() == 3 and read_published_lines(spark, tmp_path) == lines


def test_csv_types_are_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text("a,b,c,d,e\n1,1,2026-06-15,2026-06-15,\nNA,2.5,,2026-13-01,\n")
    inferred_df = read_csv(spark, str(path), null_tokens=["NA"])
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert_rows_equal(
        inferred_df,
        [(1, 1.0, MONDAY, "2026-06-15", None), (None, 2.5, None, "2026-13-01", None)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("found", "value", "wanted"),
    [
        ("STRING", "TX-1", "BIGINT"),
        ("STRING", "1.5", "BIGINT"),
        ("DOUBLE", 1.5, "BIGINT"),
        ("STRING", "2026", "DATE"),
    ],
)
def test_conform_to_schema_rejects_invalid_or_lossy_casts(
    spark, ansi, found, value, wanted
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        SparkRuntimeException, match="column x"
    ):
        conform_to_schema(
            create_df(spark, f"x {found}", [(value,)]),
            StructType.fromDDL(f"x {wanted}"),
            "input",
        ).collect()


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    create_df(spark, "card_id BIGINT, status STRING", []).write.parquet(
        f"{tmp_path}/cards.parquet"
    )
    (tmp_path / "customers.csv").write_text("customer_id,full_name,register_date\n")
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(ValueError, match="customer_id, card_type"):
        inputs.cards.count()
    with pytest.raises(ValueError, match="segment"):
        inputs.customers.count()
    with pytest.raises(FileNotFoundError, match="card_transactions"):
        inputs.ledger.count()


def test_new_processor_requires_no_code_changes(spark, tmp_path):
    contents = {
        "cards_processor_c": "card_id_c,customer_id,card_type_c,status_c\nC1,1,TOP,ON\n",
        "equivalence_table": "attribute,value_processor_c,value_standard\ncard_type,TOP,GOLD\nstatus,ON,ACTIVE\n",
        "financial_rules": "processor,card_type_raw,interest_rate,commission,insurance_fee\nC,TOP,0.01,2,3\n",
    }
    for name, text in contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    inputs = Inputs(spark, str(tmp_path), processors=("C",))
    priced_df = price_cards(inputs.processor_cards, inputs.codes, inputs.tariffs)
    assert_rows_equal(
        priced_df.select("card_id", "card_type", "status", "monthly_total_cost"),
        [("C1", "GOLD", "ACTIVE", 15.0)],
    )


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_replace_overwrites_all_partitions(spark, tmp_path, overwrite_mode):
    table = StoredTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    assert_rows_equal(table.read(), [])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": overwrite_mode}):
        for rows in ([(MONDAY, 1)], [(None, 2), (TUESDAY, 3)], [(TUESDAY, 4)], []):
            table.replace(create_df(spark, DAILY_SCHEMA, rows))
            assert_rows_equal(table.read(), rows)


def test_failed_write_leaves_table_and_readers_intact(spark, tmp_path):
    store(spark.range(2), str(tmp_path))
    snapshot_df = store(spark.range(3), str(tmp_path))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    for _ in range(2):
        with pytest.raises(SparkRuntimeException):
            store(failing_df, str(tmp_path))
        assert read_table(spark, str(tmp_path)).count() == 3
    assert (store(spark.range(4), str(tmp_path)).count(), snapshot_df.count()) == (4, 3)


def test_append_ignores_uncommitted_output_from_killed_writer(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), DAILY_SCHEMA)
    table.append(create_df(spark, DAILY_SCHEMA, [(MONDAY, 1)]))
    orphaned_task_dir = f"{get_published_folder(spark, table.path)}/_temporary/0/task_202606170000_0001_m_000000"
    create_df(spark, DAILY_SCHEMA, [(TUESDAY, 2)]).write.parquet(orphaned_task_dir)
    table.append(create_df(spark, DAILY_SCHEMA, [(TUESDAY, 2)]))
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 2)])


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    table.replace(
        create_df(spark, DAILY_SCHEMA, [(None, 1), (MONDAY, 2), (TUESDAY, 3)])
    )
    monday_mtimes = {
        name: mtime
        for name, mtime in get_part_file_mtimes(tmp_path).items()
        if str(MONDAY) in name
    }
    table.replace_partitions(
        create_df(spark, DAILY_SCHEMA, [(TUESDAY, 4)]), [None, TUESDAY]
    )
    assert_rows_equal(table.read(), [(MONDAY, 2), (TUESDAY, 4)])
    assert monday_mtimes.items() <= get_part_file_mtimes(tmp_path).items()


@pytest.mark.parametrize("write", [write_csv, write_json])
@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_never_overwritten(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_path_with_glob_characters_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        store(spark.range(1), f"{tmp_path}/run[1]")


def test_temporary_steps_removes_only_checkpoints_created_in_scope(spark):
    def get_input_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_input_dir(materialize(spark.range(3)))
    with temporary_steps(spark):
        inner_dir = get_input_dir(materialize(spark.range(3)))
        assert (
            inner_dir.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
            and inner_dir.exists()
        )
    assert (outer_dir.exists(), inner_dir.exists()) == (True, False)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_folder(
            SimpleNamespace(
                sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:/x"}
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_partition_discovery_uses_fewer_tasks_than_partitions(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    df = spark.range(3 * sc.defaultParallelism).selectExpr("id", "id AS day")
    table = StoredTable(spark, str(tmp_path), df.schema, "day")
    table.replace(df)
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "2"):
        stored_df = table.read()
    assert sorted(stored_df.collect()) == df.collect()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < df.count()
